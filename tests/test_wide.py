"""Wide price frames become flat columns and long rows, however many symbols they have."""

from seriesops.sources import wide


def test_fields_become_rows_without_an_expression_for_each(spark, capsys):
    many = [f"S{i:04d}.XB" for i in range(300)]
    fields = ", ".join(f"`{name}`: double" for name in many)
    frame = spark.createDataFrame(
        [("a", {many[0]: 1.5, many[250]: float("nan")}, {"S": 2**53 + 1}), ("b", None, {"S": None}), ("c", {many[7]: -1.0}, None)],
        f"day string, Close struct<{fields}>, Volume struct<S: bigint>")
    flat = wide.flatten_columns(frame)
    assert flat.columns == ["day", *[f"Close_{name}" for name in many], "Volume_S"]
    rows = wide.long_rows(flat, ["day"], ["Close", "Volume"])
    assert sorted((r.day, r.field, r.symbol, str(r.value)) for r in rows.collect()) == [
        ("a", "Close", many[0], "1.5"), ("a", "Close", many[250], "nan"), ("a", "Volume", "S", str(float(2**53 + 1))), ("c", "Close", many[7], "-1.0")]
    rows.explain()
    assert "explode" not in capsys.readouterr().out
