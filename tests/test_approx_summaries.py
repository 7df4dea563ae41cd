import json
import math

import duckdb
import pytest

from orderpulse.operators.reference_sql import reference_sql
from orderpulse.plans import jobs

# Exact statements of the summaries with HyperLogLog order counts; the estimated column is
# compared within 15%, every other column exactly.
EXACT = {
    "daily_business_metrics": (
        ["event_date"],
        "total_daily_orders",
        """SELECT event_date, sum(quantity * unit_price) AS total_daily_revenue,
                  count(DISTINCT order_id) AS total_daily_orders, sum(quantity) AS total_units_sold,
                  avg(quality_score) AS avg_quality_score, avg(discount) AS avg_discount_given
           FROM clean_orders GROUP BY ALL""",
    ),
    "category_daily_metrics": (
        ["event_date", "category"],
        "total_orders",
        """SELECT event_date, category, count(DISTINCT order_id) AS total_orders,
                  sum(quantity * unit_price) AS total_revenue, sum(quantity) AS total_units_sold
           FROM clean_orders GROUP BY ALL""",
    ),
    "product_performance": (
        ["product_id", "category"],
        "times_ordered",
        """SELECT product_id, category, sum(quantity) AS total_units_sold,
                  sum(quantity * unit_price) AS total_product_revenue, avg(discount) AS avg_discount_given,
                  count(DISTINCT order_id) AS times_ordered
           FROM clean_orders GROUP BY ALL""",
    ),
    "product_daily_metrics": (
        ["event_date", "product_id", "category"],
        "total_orders",
        """SELECT event_date, product_id, category, count(DISTINCT order_id) AS total_orders,
                  sum(quantity * unit_price) AS total_revenue, sum(quantity) AS total_units_sold,
                  avg(discount) AS avg_discount_given
           FROM clean_orders GROUP BY ALL""",
    ),
    "customer_360": (
        ["customer_id"],
        "total_orders_placed",
        """SELECT customer_id, sum(quantity * unit_price - discount) AS total_lifetime_spend,
                  count(DISTINCT order_id) AS total_orders_placed, min(event_date) AS first_order_date,
                  max(event_date) AS latest_order_date,
                  (SELECT v FROM (SELECT device_type AS v, count(*) AS n FROM clean_orders c2
                     WHERE c2.customer_id IS NOT DISTINCT FROM c.customer_id AND device_type IS NOT NULL
                     GROUP BY 1 ORDER BY n DESC, v LIMIT 1)) AS preferred_device,
                  (SELECT v FROM (SELECT payment_method AS v, count(*) AS n FROM clean_orders c2
                     WHERE c2.customer_id IS NOT DISTINCT FROM c.customer_id AND payment_method IS NOT NULL
                     GROUP BY 1 ORDER BY n DESC, v LIMIT 1)) AS preferred_payment_method,
                  (SELECT v FROM (SELECT category AS v, count(*) AS n FROM clean_orders c2
                     WHERE c2.customer_id IS NOT DISTINCT FROM c.customer_id AND category IS NOT NULL
                     GROUP BY 1 ORDER BY n DESC, v LIMIT 1)) AS preferred_category
           FROM clean_orders c GROUP BY customer_id""",
    ),
}


def close(a, b):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


@pytest.mark.parametrize("name", sorted(EXACT))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_summary_matches_exact_statement(spark, data_dir, name, scale):
    keys, estimated, sql = EXACT[name]
    folder = f"{data_dir}/{scale}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW order_events AS SELECT * FROM '{folder}/order_events.parquet'")
    con.execute(f"CREATE VIEW clean_orders AS {reference_sql()['clean_orders_refresh']}")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    expected = {tuple(row[columns.index(k)] for k in keys): dict(zip(columns, row)) for row in cursor.fetchall()}
    got = {tuple(r[k] for k in keys): r.asDict() for r in getattr(jobs, name)(spark, folder).collect()}
    assert got.keys() == expected.keys()
    for key, want in expected.items():
        row = got[key]
        exact = want[estimated]
        assert abs(row[estimated] - exact) <= 0.15 * exact, (key, row[estimated], exact)
        if exact <= 5:
            assert row[estimated] == exact
        for column, value in want.items():
            if column != estimated:
                assert close(row[column], value), (name, key, column, row[column], value)
    if name == "customer_360":
        for key, row in got.items():
            expected_avg = math.floor(row["total_lifetime_spend"] / row["total_orders_placed"] * 100 + 0.5) / 100
            assert row["avg_order_value"] == expected_avg


def test_schema_inference_matches_python(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.01/landing_json.parquet")
    kinds = {}
    for (text,) in lines.select("line").collect():
        try:
            obj = json.loads(text)
        except ValueError:
            continue
        if not isinstance(obj, dict):
            continue
        for key, value in obj.items():
            if value is None:
                kind = "null"
            elif isinstance(value, bool):
                kind = "boolean"
            elif isinstance(value, int):
                kind = "integer"
            elif isinstance(value, float):
                kind = "number"
            elif isinstance(value, dict):
                kind = "object"
            else:
                kind = "string"
            kinds.setdefault(key, []).append(kind)
    expected = {}
    for key, seen in kinds.items():
        values = {k for k in seen if k != "null"}
        if not values:
            json_type = "STRING"
        elif values == {"integer"}:
            json_type = "BIGINT"
        elif values <= {"integer", "number"}:
            json_type = "DOUBLE"
        elif values == {"boolean"}:
            json_type = "BOOLEAN"
        elif values == {"object"}:
            json_type = "STRUCT"
        else:
            json_type = "STRING"
        expected[key] = (json_type, len(seen), seen.count("null"))
    got = {r.field_name: (r.json_type, r.present_lines, r.null_lines) for r in jobs.json_schema_inference(spark, f"{data_dir}/sf0.01").collect()}
    assert got == expected
