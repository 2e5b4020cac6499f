"""Run one job over a folder of input tables and write its result.

    python -m clickpulse.cli hot_items /data/tables /data/out/hot_items
    spark-submit clickpulse/cli.py channel_counts /data/tables /data/out/channels --format json
    python -m clickpulse.cli append_sensor_csv /data/tables /data/out/sensor_csv
    python -m clickpulse.cli upsert_temperatures /data/tables jdbc:postgresql://db/shop
    python -m clickpulse.cli write_temperature_hash /data/tables sensor_temperature --client shop_clients:key_value

Exports such as ``append_sensor_csv`` fix their own format and ignore ``--format``.
Deliveries such as the last two take a database URL, a hash, an index or the
message queue's servers instead of a folder; ``--client`` names a function, as
``module:function``, that returns a client for systems Spark cannot write to.
The session comes from the launcher (``spark-submit``) or, with ``--master``,
is created here with the library's settings.
"""

from __future__ import annotations

import argparse
import sys
from importlib import import_module

from clickpulse.plans import (behavior, connectors, daily, journeys, marketing, pages, resumable, sensors, shoppers, text,
                              user_functions, visits)
from clickpulse.plans.deliveries import DELIVERIES
from clickpulse.plans.exports import EXPORTS

_NAMES = {
    behavior: ["hot_items", "hot_items_sql", "hot_items_report", "hot_items_retract_stream", "hot_items_streamed",
               "item_view_counts", "page_views", "item_window_views", "unique_visitors",
               "unique_visitors_cumulative", "unique_visitors_bitmap", "unique_visitors_approx",
               "unique_visitors_per_event", "partition_skew_report"],
    pages: ["hot_pages", "hot_pages_streamed", "hot_pages_late_rows", "hot_pages_report", "page_window_counts",
            "parse_access_log", "access_log_quarantine"],
    marketing: ["channel_counts", "marketing_json_lines"],
    journeys: ["purchase_attribution", "channel_funnel", "abandoned_carts", "visitor_retention", "click_flood_alert",
               "category_report"],
    visits: ["web_sessions", "page_flow"],
    daily: ["behavior_daily_table"],
    shoppers: ["bought_together", "next_day_buyers"],
    text: ["word_count", "running_word_count", "line_length", "explode_fields"],
    connectors: ["ingest_sensor_lines", "sensor_lines_quarantine", "kafka_json_ingest", "kafka_json_rejects",
                 "sensor_json_relay", "sensor_upsert_documents", "sensor_text_messages",
                 "sensor_index_documents"],
    sensors: ["filter_threshold", "split_stream", "connect_streams", "union_high_low_all", "select_sensor_rows",
              "group_count_avg", "table_agg_top2", "latest_temperature_hash", "sensor_temperature_upsert",
              "export_sensor_csv", "running_count", "rolling_max_by", "rolling_reduce", "jump_alert",
              "rising_alert", "keyed_timer_followups", "keyed_state_profile", "group_stats_changelog",
              "event_time_watermark", "moving_stats", "sliding_count_window", "tumbling_count_window",
              "session_window", "late_reading_tags", "window_counts_with_lateness", "tumbling_max_by",
              "tumbling_max_by_late_rows", "tumbling_stats", "processing_time_window", "sensor_minute_series"],
    user_functions: ["sensor_id_hash", "split_sensor_id", "udaf_average_temperature", "reading_map_roundtrip",
                     "map_with_task_setup"],
    resumable: ["resumable_sensor_counts"],
}
#: Every job by name.
JOBS = {name: getattr(module, name) for module, names in _NAMES.items() for name in names}


def main(argv: list[str] | None = None, spark=None) -> int:
    parser = argparse.ArgumentParser(description="Run a clickpulse job and write its result.")
    parser.add_argument("job", choices=sorted(JOBS | EXPORTS | DELIVERIES))
    parser.add_argument("tables_dir", help="folder holding <table>.parquet inputs")
    parser.add_argument("out", help="output folder, or the target of a delivery")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--master", default=None, help="create the session with this master")
    parser.add_argument("--client", help="module:function that makes a client for a delivery")
    args = parser.parse_args(argv)

    if spark is None:
        from clickpulse.session import get_session

        spark = get_session(args.master)
    if args.job in EXPORTS:
        EXPORTS[args.job](spark, args.tables_dir, args.out)
        return 0
    if args.job in DELIVERIES:
        module, _, function = (args.client or "").partition(":")
        DELIVERIES[args.job](spark, args.tables_dir, args.out, getattr(import_module(module), function) if module else None)
        return 0
    result = JOBS[args.job](spark, args.tables_dir)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer = writer.option("header", "true")
    getattr(writer, args.format)(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
