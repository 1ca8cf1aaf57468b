from foldwise import limits
from foldwise.operators.ordering import RangedOrder
from tests.support import to_sorted_pandas


def test_the_sketch_of_a_computed_key_is_given_its_values_and_not_its_formula(
    spark, configure, monkeypatch, capsys
):
    configure(limits.RANGE_ROWS.setting, 100)
    rows = spark.range(400).selectExpr("exp(id / 100D) AS score")
    collect = type(rows).collect
    monkeypatch.setattr(
        type(rows), "collect", lambda table: table.explain() or collect(table)
    )
    order = RangedOrder.by_value(rows, [], "-score")
    sketches = [
        line
        for line in capsys.readouterr().out.lower().splitlines()
        if "approx_percentile" in line
    ]
    assert sketches and not any("exp(" in line for line in sketches)
    sizes = to_sorted_pandas(order.with_range(rows)).groupby("_range").size()
    assert len(sizes) == 4 and sizes.between(90, 110).all()
