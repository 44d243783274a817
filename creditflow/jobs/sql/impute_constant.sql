-- Missing categorical values of current transactions become 'missing'.
WITH latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY TransactionId ORDER BY received_at DESC) AS rn FROM transactions) WHERE rn = 1)
SELECT TransactionId, coalesce(ProductCategory, 'missing') AS ProductCategory,
       coalesce(ProviderId, 'missing') AS ProviderId, coalesce(ChannelId, 'missing') AS ChannelId,
       coalesce(ProductId, 'missing') AS ProductId FROM latest
