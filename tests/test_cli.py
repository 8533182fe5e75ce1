from collections import Counter
from decimal import Decimal

import pytest

from tests.support import (
    to_multiset,
    make_customer,
    day,
    make_deliveries,
    item,
    make_order,
    product,
)
from tillbook.catalog import all_queries
from tillbook.cli import EXIT_TESTS_FAILED, main
from tillbook.model import ENTITIES
from tillbook.sources.folder import Folder
from tillbook.sources.table import Table
from tillbook.warehouse import Warehouse

# Synthetic source files for a single sale: entity -> (file contents, load options).
FILES = {
    "orders": (
        "id,date,customer,status\r\n1,2024-01-05,1,CLOSED\r\n",
        ["--header", "--crlf"],
    ),
    "order_items": ("1;1;1;2;18.00;10.00\n", ["--separator", ";"]),
    "customers": ("", []),
    "products": ('1,1,"Kettle, red",,10.00,\n', ["--quoted"]),
    "categories": ("1,1,Pots\n", []),
    "departments": ('{"department_id":1,"department_name":"Kitchen"}\n', ["--json"]),
}
LATE_CUSTOMER = "1,Ada,Quill,ada@mail.example,made-up,1 Elm Row,Oakmere,QB,01234\n"


def test_load_refresh_repair_keys_and_report_end_to_end(spark, tmp_path, capsys):
    def run_cli(command, *args):
        return main([command, "--warehouse", str(tmp_path / "warehouse"), *args])

    def load_file(entity, file_name, text, *options):
        (tmp_path / file_name).write_bytes(text.encode())
        assert run_cli("load", entity, str(tmp_path), file_name, *options) == 0

    for entity, (text, options) in FILES.items():
        load_file(entity, f"{entity}-1", text, "--run-time", "2024-01-06", *options)
    capsys.readouterr()
    assert (
        run_cli("refresh", "--run-time", "2024-01-06", "--strict") == EXIT_TESTS_FAILED
    )
    failed_checks = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ][1:]
    assert [line.replace(" ", "") for line in failed_checks] == [
        "|fact_sales|customer_key|not_null|1|"
    ]

    load_file(
        "customers", "customers-2", LATE_CUSTOMER, "--output", str(tmp_path / "loaded")
    )
    assert to_multiset(spark.read.parquet(str(tmp_path / "loaded"))) == {
        ("customers-2", "LOADED", 1, 0): 1
    }
    assert (
        run_cli(
            "refresh",
            "--task",
            "staging",
            "--task",
            "snapshots",
            "--task",
            "dimensions",
        )
        == 0
    )
    run_cli("repair-keys")
    assert "Repaired 1 rows." in capsys.readouterr().out

    run_cli(
        "sales-by",
        "customer_state",
        "product_name",
        "department_name",
        "--output",
        str(tmp_path / "report"),
    )
    assert to_multiset(spark.read.parquet(str(tmp_path / "report"))) == Counter(
        [
            (
                "QB",
                "Kettle, red",
                "Kitchen",
                1,
                1,
                2,
                Decimal("20.00"),
                Decimal("18.00"),
                Decimal("2.00"),
            )
        ]
    )
    run_cli("rebuild-fact")
    run_cli("superseded")
    assert "marts/fact_sales/write-" in capsys.readouterr().out


def test_sql_publish_and_maintenance_commands_on_persisted_warehouse(
    spark, tmp_path, capsys
):
    first_ts, second_ts = day(10), day(10, 4)
    raw_tables = make_deliveries(
        spark,
        orders=[make_order(1, day(5), first_ts), make_order(2, day(11, 4), second_ts)],
        order_items=[
            item(1, 1, first_ts),
            item(2, 1, first_ts, subtotal="3.00"),
            item(2, 2, second_ts, subtotal="4.00"),
        ],
        customers=[make_customer(1, first_ts), make_customer(1, second_ts, state="ZR")],
        products=[product(1, first_ts), product(1, second_ts, category=2)],
        categories=[(1, 1, "Pots", first_ts), (2, 1, "Gifts", first_ts)],
        departments=[(1, "Kitchen", first_ts)],
    )
    data_dir, warehouse_dir, reports_dir = (
        str(tmp_path / name) for name in ("data", "warehouse", "reports")
    )
    for entity in ENTITIES:
        raw_tables[entity].write.parquet(f"{data_dir}/{entity.raw_name}.parquet")

    def run_cli(command, *args):
        capsys.readouterr()
        assert main([command, "--warehouse", warehouse_dir, *args]) == 0
        return capsys.readouterr().out.replace(" ", "")

    def query_star_schema():
        sql = """SELECT calendar_quarter, c.customer_state, g.category_name, net_sales_amount FROM Fact_Sales
            JOIN dim_dates USING (order_date_key) JOIN dim_customers c USING (customer_key)
            JOIN dim_categories g USING (category_key) ORDER BY 1"""
        return [
            line for line in run_cli("sql", sql).splitlines() if line.startswith("|")
        ][1:]

    def read_report(name, *columns):
        return to_multiset(Table(Folder(spark, reports_dir) / name).read(), *columns)

    for run_ts in (first_ts, second_ts):
        run_cli("refresh", "--data-dir", data_dir, "--run-time", run_ts.isoformat())
    run_cli("calendar")
    assert query_star_schema() == ["|1|QB|Pots|10.00|", "|2|ZR|Gifts|4.00|"]
    new_session = spark.newSession()
    assert len(Warehouse.at(new_session, warehouse_dir).register_views()) == 17
    assert new_session.table("orders_view").count() == 2

    assert "|sales_by_state|2|2|2|2|14.00|10.00|" in run_cli("publish", reports_dir)
    assert "sales_by_state" not in run_cli(
        "publish", reports_dir, "--report", "revenue_trend"
    )
    assert read_report("revenue_trend", "month(order_month)", "running_net") == {
        (1, 10): 1,
        (4, 14): 1,
    }
    assert read_report("product_category_movement") == {
        (1, second_ts, "Kettle 1", 1, 2): 1
    }
    assert read_report(
        "customer_address_changes", "changed_at", "old_state", "new_state"
    ) == {(second_ts, "QB", "ZR"): 1}

    assert [
        run_cli("withdraw", second_ts.isoformat(), "--data-dir", data_dir)
        for _ in range(2)
    ] == [
        "Corrected1factrows.\n",
        "Corrected0factrows.\n",
    ]
    assert [run_cli("compact") for _ in range(2)] == [
        "Compacted2months.\n",
        "Compacted0months.\n",
    ]
    assert query_star_schema() == ["|1|QB|Pots|10.00|", "|2|QB|Pots|4.00|"]


def test_queries_can_be_listed_and_run(spark, messy_shop, capsys):
    main(["list-queries"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    main(["query", "table_counts", "--data-dir", messy_shop])
    assert "ORDER_ITEMS|440" in capsys.readouterr().out


def test_rejects_timezone_aware_run_time(capsys):
    with pytest.raises(SystemExit):
        main(
            ["refresh", "--warehouse", "unused", "--run-time", "2024-01-06T00:00+01:00"]
        )
    assert "zoneless_time" in capsys.readouterr().err
