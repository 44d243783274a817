-- Missing count per column with any; NaN counts as missing for Amount.
SELECT * FROM (
  UNPIVOT (SELECT count_if(TransactionId IS NULL) AS TransactionId, count_if(BatchId IS NULL) AS BatchId,
                  count_if(AccountId IS NULL) AS AccountId, count_if(CustomerId IS NULL) AS CustomerId,
                  count_if(ProviderId IS NULL) AS ProviderId, count_if(ProductId IS NULL) AS ProductId,
                  count_if(ProductCategory IS NULL) AS ProductCategory, count_if(ChannelId IS NULL) AS ChannelId,
                  count_if(Amount IS NULL OR isnan(Amount)) AS Amount, count_if(Value IS NULL) AS Value,
                  count_if(TransactionStartTime IS NULL) AS TransactionStartTime,
                  count_if(PricingStrategy IS NULL) AS PricingStrategy, count_if(FraudResult IS NULL) AS FraudResult,
                  count_if(received_at IS NULL) AS received_at FROM transactions)
  ON COLUMNS(*) INTO NAME column_name VALUE missing) WHERE missing > 0
