from decimal import Decimal

import pytest

from tallyhouse.cli import build_parser, main
from tallyhouse.plans.sales.freight import freight_by_quarter
from tallyhouse.registry import JOBS, LOOKUPS, STREAMS, all_queries
from tests.support import to_multiset, values


@pytest.fixture
def run_job(warehouse):
    return lambda *args: main(
        [*args, "--input", warehouse.source, "--output", warehouse.folder]
    )


def test_every_command_has_help(capsys):
    parser = build_parser()
    help_text = parser.format_help()
    for command in (*all_queries().values(), *LOOKUPS, *JOBS, *STREAMS):
        assert command.__name__ in help_text
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([command.__name__, "--help"])
        assert "--input" in capsys.readouterr().out


def test_query_accepts_options_and_saves_result(spark, sample, tmp_path):
    output_path = str(tmp_path / "result")
    assert (
        main(
            [
                "freight_by_quarter",
                "--input",
                sample,
                "--above",
                "5",
                "--save",
                output_path,
            ]
        )
        == 0
    )
    assert to_multiset(spark.read.parquet(output_path)) == to_multiset(
        freight_by_quarter(spark, sample, above=5)
    )


def test_lookup_accepts_single_id_or_table(awkward, capsys):
    main(["look_up_stock_value", "--input", awkward, "--requested", "404"])
    assert "|404       |NULL" in capsys.readouterr().out
    main(["look_up_stock_value", "--input", awkward, "--requested", "order_details"])
    assert "only showing top" in capsys.readouterr().out


def test_job_output_is_queryable_with_sql(run_job, warehouse, capsys):
    options = ("--where", "product_id = 3", "--factor", "0", "--run-id", "1")
    assert run_job("reprice_products", *options) == 0
    assert values(warehouse.newest().read("price_audit"), "new_price") == [Decimal(0)]
    statement = "SELECT 'audited ' || product_id FROM price_audit JOIN products USING (product_id)"
    main(["run_sql", "--input", warehouse.folder, "--statement", statement])
    assert "audited 3" in capsys.readouterr().out


def test_rejected_change_exits_with_error(run_job, capsys):
    options = ("--category-id", "1", "--price-cap", "0.5", "--run-id", "1")
    assert run_job("raise_category_prices", *options) == 1
    assert "fails its check" in capsys.readouterr().err


def test_stream_processes_available_data_and_terminates(spark, run_job, warehouse):
    assert run_job("start_freight_summary", "--orders", "trade_orders") == 0
    summary_df = warehouse.newest().read("quarterly_freight")
    assert to_multiset(summary_df) == to_multiset(
        freight_by_quarter(spark, warehouse.source)
    )
