"""Views and table functions that expose the store's analyses to SQL users.

Views are evaluated as of the ``as_of`` session variable, or the current time if it is null. They
are defined in SQL text because Spark re-evaluates session variables only in SQL-defined views.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quotelake.functions.clock import whole_day
from quotelake.operators import market, quality, trends
from quotelake.plans.setup import register
from quotelake.sources.layout import ANY_DAY, DAY_COLUMN
from quotelake.sources.schemas import (
    ASSETS,
    DAILY_PERFORMANCE,
    MARKET_SENTIMENT,
    RANKING_HISTORY,
    REPORTS,
    VOLATILITY_ANALYSIS,
    Table,
)
from quotelake.sources.store import Store

VIEW_TABLES = (REPORTS, VOLATILITY_ANALYSIS, MARKET_SENTIMENT, RANKING_HISTORY)
SOURCE_TABLES = (*VIEW_TABLES, ASSETS, DAILY_PERFORMANCE)

_AS_OF_SQL = "coalesce(session.as_of, convert_timezone('UTC', localtimestamp()))"


def set_session_as_of(spark: SparkSession, as_of: datetime | None) -> None:
    """Set the ``as_of`` session variable used by the views. Pass ``None`` to use the current time."""
    sql_literal = (
        "NULL" if as_of is None else f"TIMESTAMP_NTZ '{as_of.isoformat(sep=' ')}'"
    )
    spark.sql(f"DECLARE OR REPLACE VARIABLE as_of TIMESTAMP_NTZ DEFAULT {sql_literal}")


def publish_views(store: Store, as_of: datetime | None = None) -> list[str]:
    """Set the session's ``as_of``, create or replace the four temporary views, and return their names.

    The views read catalog tables, so they reflect the latest committed data at query time.
    """
    register(store, VIEW_TABLES)
    return _define_views(store, as_of)


def publish_all(store: Store, as_of: datetime) -> list[list[str]]:
    """Create or replace the four views and three table functions, and return both lists of names.

    The table functions stay pinned to the given ``as_of`` even if the session variable changes.
    """
    register(store, SOURCE_TABLES)
    return [_define_views(store, as_of), _define_functions(store, as_of)]


def _build_lookback_sql(store: Store, table: Table, lookback_days: int) -> str:
    """Build a table reference and ``WHERE`` clause for a lookback window, with partition pruning.

    The window starts at midnight ``lookback_days`` days before ``as_of`` and runs through ``as_of``.
    """
    start_date_sql = f"date_sub(date({_AS_OF_SQL}), {lookback_days})"
    return f"""
        {store.catalog.name(table)}
        WHERE {table.time} BETWEEN CAST({start_date_sql} AS TIMESTAMP_NTZ) AND {_AS_OF_SQL}
        AND ({DAY_COLUMN} = '{ANY_DAY}' OR {DAY_COLUMN} >= string({start_date_sql}))
    """


def _mean_change_sql(column: str) -> str:
    return f"try_divide(double(sum({column}) * 10000), count({column})) / 10000"


def _define_views(store: Store, as_of: datetime | None) -> list[str]:
    performance_order = "avg_change_7d DESC NULLS FIRST, symbol, name NULLS LAST"
    views = {
        "latest_reports": f"""
            SELECT report_type, report_date, total_cryptos, avg_price, total_market_cap
            FROM (
                SELECT *, row_number() OVER (
                    PARTITION BY report_type ORDER BY report_date DESC NULLS FIRST, id DESC
                ) AS age
                FROM {store.catalog.name(REPORTS)}
            )
            WHERE age = 1
        """,
        "current_volatility": f"""
            SELECT volatility_category, count(*) AS row_count,
                {_mean_change_sql("abs_change")} AS avg_change, max(abs_change) AS max_change
            FROM {_build_lookback_sql(store, VOLATILITY_ANALYSIS, 0)}
            GROUP BY volatility_category
        """,
        "current_market_sentiment": f"""
            SELECT analysis_date, sentiment_score, positive_ratio, total_analyzed, avg_volatility
            FROM {_build_lookback_sql(store, MARKET_SENTIMENT, 1)}
            ORDER BY analysis_date DESC, id DESC
            LIMIT 1
        """,
        "top_performers_7d": f"""
            SELECT row_number() OVER (ORDER BY {performance_order}) AS position, *
            FROM (
                SELECT symbol, name, {_mean_change_sql("change_percent_24hr")} AS avg_change_7d,
                    count(*) AS data_points
                FROM {_build_lookback_sql(store, RANKING_HISTORY, trends.WEEK_DAYS)}
                GROUP BY symbol, name
                HAVING data_points >= {trends.MIN_SNAPSHOTS}
                ORDER BY {performance_order}
                LIMIT {trends.TOP_PERFORMERS}
            )
        """,
    }
    set_session_as_of(store.spark, as_of)
    for name, query in views.items():
        store.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
    return list(views)


def _define_functions(store: Store, as_of: datetime) -> list[str]:
    read = store.catalog.read
    assets = read(ASSETS)
    weekly_rankings = read(RANKING_HISTORY, trends.get_weekly_snapshot_period(as_of))
    series = market.build_market_series(assets, "created_at", as_of)
    functions = {
        "generate_weekly_trends_report": trends.build_weekly_trends_plan(
            weekly_rankings, as_of
        ),
        "analyze_market_correlations": market.series_correlations(series),
        "check_data_integrity": quality.data_integrity(
            assets,
            read(VOLATILITY_ANALYSIS, whole_day(as_of)),
            read(MARKET_SENTIMENT),
            read(DAILY_PERFORMANCE),
            as_of,
        ),
    }
    for name, df in functions.items():
        df.createOrReplaceTempView(f"{name}_rows")
        schema_ddl = ", ".join(f"`{column}` {dtype}" for column, dtype in df.dtypes)
        store.spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}() RETURNS TABLE ({schema_ddl})"
            f" RETURN SELECT * FROM {name}_rows"
        )
    return list(functions)


def count_rows(
    spark: SparkSession, views: list[str], functions: list[str]
) -> DataFrame:
    """Query each view and table function through SQL and return its row count."""
    objects = [(name, "view", name) for name in views]
    objects += [(name, "function", f"{name}()") for name in functions]
    return spark.sql(
        " UNION ALL ".join(
            f"SELECT '{name}' AS object_name, '{kind}' AS kind, count(*) AS row_count FROM {source}"
            for name, kind, source in objects
        )
    )


def read_views_as_of(spark: SparkSession, as_of: datetime) -> DataFrame:
    """Set the session's ``as_of`` and union the three time-dependent views into a common schema."""
    set_session_as_of(spark, as_of)
    return spark.sql("""
        SELECT session.as_of AS as_of, *
        FROM (
            SELECT 'current_volatility' AS view_name, volatility_category AS label,
                CAST(NULL AS STRING) AS name, row_count AS data_points, avg_change AS value
            FROM current_volatility
            UNION ALL
            SELECT 'current_market_sentiment', sentiment_score, NULL, total_analyzed,
                double(positive_ratio)
            FROM current_market_sentiment
            UNION ALL
            SELECT 'top_performers_7d', symbol, name, data_points, avg_change_7d
            FROM top_performers_7d
        )
        """)
