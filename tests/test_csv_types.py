"""Types of CSV columns over files that disagree; the files are made up for the tests."""

from creditflow.sources.csv_types import infer_types, read_with_types

FILES = [
    (1, "\ufeffid,n,x,Remarks\r\n1,5,2.5,\"a, b\"\r\n2,N/A,3,\r\n"),
    (2, "x,id,big,n\n.5,3,9223372036854775808,+7\n-1.,4\n\n"),
    (3, "N,none,id\n"),
    (4, "id,none,N\n5,null,1 000\n"),
    (5, ""),
]


def test_types_fit_every_file(spark):
    files = spark.createDataFrame(FILES, "drop_id long, content string")
    found = {r.column_name: tuple(r)[1:] for r in infer_types(files).collect()}
    assert found == {
        "id": ("bigint", 4, 5, 0), "n": ("bigint", 2, 2, 0), "x": ("double", 2, 4, 0), "Remarks": ("string", 1, 1, 1),
        "big": ("double", 1, 1, 0), "N": ("string", 2, 1, 1), "none": ("string", 2, 0, 0)}
    assert {tuple(r) for r in infer_types(files.orderBy("content")).collect()} == {(k, *v) for k, v in found.items()}
    table = read_with_types(files, {name: v[0] for name, v in found.items()})
    assert dict(table.dtypes)["N"] == "string" and dict(table.dtypes)["n_2"] == "bigint"
    rows = {r.id: r for r in table.collect()}
    assert rows.keys() == {1, 2, 3, 4, 5}
    assert [rows[i].n_2 for i in range(1, 6)] == [5, None, 7, None, None]
    assert (rows[1].Remarks, rows[3].x, rows[4].x, rows[5].N, rows[5].none) == ("a, b", 0.5, -1.0, "1 000", None)
    assert infer_types(files.where("drop_id > 9")).count() == 0
