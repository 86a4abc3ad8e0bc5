"""The wide order-propensity table joins blocks that were stored before."""

from behavio.plans.propensity import OrderTables, feature_table
from behavio.sources.tables import ORDER_SCHEMAS
from conftest import assert_same_rows


def test_stored_blocks_are_joined_to_the_same_table(spark, tmp_path, capsys):
    made_up = {
        "order_future": [(1, 0, "train"), (2, 1, "train"), (3, None, "test")],
        "user_profile": [(1, "m", "p", "60"), (2, None, "q", None)],
        "user_action": [(u, kind, 1_500_000_000 + 40 * i * u) for u in (1, 2) for i, kind in enumerate((1, 5, 6, 7, 8, 5, 6))],
        "order_history": [(1, 10, 1_500_000_100, 0, "c", "Japan", "Asia"), (2, 11, 1_500_000_200, 1, "d", "France", "Europe")],
        "user_comment": [(1, 10, 4.0, None, None)],
        "user_extra": [(1, 0.5, 1.0, 2.0, 3.0)],
    }
    tables = OrderTables({name: spark.createDataFrame(rows, ORDER_SCHEMAS[name]) for name, rows in made_up.items()})

    def store(name, table):
        table.write.parquet(f"{tmp_path}/{name}")
        return spark.read.parquet(f"{tmp_path}/{name}")

    joined, plain = feature_table(tables, store), feature_table(tables)
    joined.explain()
    assert "Window" not in capsys.readouterr().out
    assert joined.columns == plain.columns
    assert_same_rows([tuple(r) for r in joined.collect()], [tuple(r) for r in plain.collect()])
