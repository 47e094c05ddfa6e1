"""Command line: run a batch job over a folder of input tables.

    python -m tidelog list
    python -m tidelog show  JOB --tables DIR [--rows N]
    python -m tidelog write JOB --tables DIR --out PATH [--quarantine PATH]

``write`` uses the job's own sink (Avro for the roster, '(a,b)' text lines
for the latency reports, Parquet otherwise) and fails if the output path
exists. Loads also write their rejected lines to ``--quarantine``.
"""

from __future__ import annotations

import argparse
import json
import sys

from tidelog.plans import city, consumers, hr, keyed_store, latency, lines, loads, messages, people, users, visits, weblogs
from tidelog.session import build_session
from tidelog.sources.sinks import write_parquet
from tidelog.tables import read_table

JOBS = {
    "employee_roster": hr.employee_roster,
    "department_headcount": hr.department_headcount,
    "department_match_count": hr.department_match_count,
    "sql_report": hr.sql_report,
    "sorted_people": people.sorted_people,
    "url_latency": weblogs.url_latency,
    "url_latency_pairwise": weblogs.url_latency_pairwise,
    "url_hit_count": weblogs.url_hit_count,
    "url_latency_percentiles": weblogs.url_latency_percentiles,
    "access_log_load": weblogs.access_log_load,
    "staff_table_load": loads.staff_table_load,
    "dept_table_load": loads.dept_table_load,
    "people_table_load": loads.people_table_load,
    "visit_load": loads.visit_load,
    "cell_latest": keyed_store.cell_latest,
    "cell_upsert": keyed_store.cell_upsert,
    "cell_delete": keyed_store.cell_delete,
    "cell_apply_changes": keyed_store.cell_apply_changes,
    "cell_lookup": keyed_store.cell_lookup,
    "column_scan": keyed_store.column_scan,
    "family_scan": keyed_store.family_scan,
    "user_city_dimension": keyed_store.user_city_dimension,
    "action_load": city.action_load,
    "city_activity": city.city_activity,
    "city_activity_cumulative": city.city_activity_cumulative,
    "city_activity_distinct_users": city.city_activity_distinct_users,
    "city_activity_store": city.city_activity_store,
    "city_activity_asof": city.city_activity_asof,
    "approx_city_users": city.approx_city_users,
    "city_activity_late_report": city.city_activity_late_report,
    "approx_bucket_visitors": visits.approx_bucket_visitors,
    "topic_visit_count": visits.topic_visit_count,
    "topic_visit_count_cumulative": visits.topic_visit_count_cumulative,
    "topic_visit_publish": visits.topic_visit_publish,
    "topic_visit_count_watermarked": visits.topic_visit_count_watermarked,
    "topic_visit_city_count": visits.topic_visit_city_count,
    "topic_url_latency": latency.topic_url_latency,
    "topic_url_latency_cumulative": latency.topic_url_latency_cumulative,
    "topic_url_hits": latency.topic_url_hits,
    "topic_url_latency_percentiles": latency.topic_url_latency_percentiles,
    "envelope_unwrap": messages.envelope_unwrap,
    "topic_redelivery_report": messages.topic_redelivery_report,
    "topic_dedup": messages.topic_dedup,
    "topic_partition_hotspots": messages.topic_partition_hotspots,
    "envelope_reject_report": messages.envelope_reject_report,
    "resume_positions": consumers.resume_positions,
    "resume_replay": consumers.resume_replay,
    "consumer_lag": consumers.consumer_lag,
    "consumer_lag_history": consumers.consumer_lag_history,
    "offset_ledger_check": consumers.offset_ledger_check,
    "offset_ledger_build": consumers.offset_ledger_build,
    "resumable_consumer": consumers.resumable_consumer,
    "stream_word_count": lines.stream_word_count,
    "stream_word_count_cumulative": lines.stream_word_count_cumulative,
    "stream_field_count": lines.stream_field_count,
    "stream_field_count_cumulative": lines.stream_field_count_cumulative,
    "stream_visit_count": lines.stream_visit_count,
    "stream_visit_count_cumulative": lines.stream_visit_count_cumulative,
    "roster_exceptions": hr.roster_exceptions,
    "url_latency_trend": weblogs.url_latency_trend,
    "action_reject_batches": city.action_reject_batches,
    "topic_visit_late_messages": visits.topic_visit_late_messages,
    "offset_ledger_compact": consumers.offset_ledger_compact,
    "user_sessions": users.user_sessions,
    "action_last_visit": users.action_last_visit,
    "user_profile": users.user_profile,
    "visitor_retention": users.visitor_retention,
    "user_city_history": users.user_city_history,
}

# Jobs with a sink of their own: (spark, tables, out) -> report.
WRITERS = {
    "employee_roster": hr.run_employee_roster,
    "department_headcount": hr.run_department_headcount,
    "department_match_count": hr.run_department_match_count,
    "sorted_people": people.run_sorted_people,
    "url_latency": weblogs.run_url_latency,
    "url_latency_pairwise": weblogs.run_url_latency_pairwise,
    "topic_visit_count_watermarked": visits.run_topic_visit_count_watermarked,
}

# Loads with the table they parse and the columns that name one of its rows.
LINE_KEYS = ["path", "line_no"]
LOADS = {
    "staff_table_load": ("staff_lines", LINE_KEYS),
    "dept_table_load": ("dept_lines", LINE_KEYS),
    "people_table_load": ("people_lines", LINE_KEYS),
    "visit_load": ("visit_lines", LINE_KEYS),
    "access_log_load": ("access_lines", LINE_KEYS),
    "action_load": ("topic_log", ["partition", "offset"]),
}


def write_job(spark, name: str, tables: str, out: str, quarantine: str | None) -> dict:
    if name in WRITERS:
        return WRITERS[name](spark, tables, out) or {}
    if name == "topic_archive":
        from tidelog.plans.archive import run_topic_archive
        return run_topic_archive(spark, tables, out)
    result = JOBS[name](spark, tables)
    if name in LOADS:
        if not quarantine:
            raise SystemExit(f"{name} needs --quarantine")
        table, keys = LOADS[name]
        source = (messages.topic_log(spark, tables, messages.ACTIONS) if table == "topic_log"
                  else read_table(spark, tables, table))
        loads.write_load(result, source, keys, out, quarantine)
        return {}
    write_parquet(result, out)
    return {}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tidelog", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    show = sub.add_parser("show")
    show.add_argument("job")
    show.add_argument("--tables", required=True)
    show.add_argument("--rows", type=int, default=20)
    write = sub.add_parser("write")
    write.add_argument("job")
    write.add_argument("--tables", required=True)
    write.add_argument("--out", required=True)
    write.add_argument("--quarantine")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(set(JOBS) | {"topic_archive"})))
        return 0
    spark = build_session()
    if args.command == "show":
        JOBS[args.job](spark, args.tables).show(args.rows, truncate=False)
    else:
        print(json.dumps(write_job(spark, args.job, args.tables, args.out, args.quarantine)))
    return 0


if __name__ == "__main__":
    sys.exit(main())
