"""Access-log reports: latency per URL, the ordered pairwise fold, hits.

Lines are ``yyyy-MM-dd HH:mm - ip url <latency>ms - bytes`` split on single
spaces: field 4 is the URL and field 5 the latency with its unit. Latency and
hit aggregates are partial-then-final, so a hot URL is combined inside each
map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions.text import field
from tidelog.functions.times import with_minute_time
from tidelog.operators.fold import pairwise_fold
from tidelog.operators.quantiles import nearest_rank_percentiles
from tidelog.operators.records import access_fields, access_status, parse_access_log, with_fields
from tidelog.sources.sinks import write_pair_text
from tidelog.session import checkpoint_table
from tidelog.tables import read_table
from tidelog.sqltext import bucket_start, fields, int32, minute_time, utc


def access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "access_lines")


def mean_latency(lines: DataFrame) -> DataFrame:
    """(url, mean_latency): 64-bit sum div count over lines with 6+ fields
    and an integer latency; the URL is field 4 as written."""
    usable = (F.col("n_fields") >= 6) & F.col("latency").isNotNull()
    sums = access_fields(lines).groupBy(F.col("url_text").alias("url")).agg(
        F.sum(F.when(usable, F.col("latency").cast("long"))).alias("_sum"),
        F.count(F.when(usable, 1)).alias("_n"))
    return sums.where(F.col("_n") > 0).select("url", F.expr("_sum div _n").alias("mean_latency"))


def latency_percentiles(lines: DataFrame) -> DataFrame:
    """(url, lines, p50, p95, p99): exact nearest-rank latency percentiles
    per URL over the same lines as the mean (6+ fields, integer latency).
    Lines are counted per (URL, latency) before the shuffle, so a hot URL is
    one row per distinct latency."""
    usable = (F.col("n_fields") >= 6) & F.col("latency").isNotNull()
    timed = access_fields(lines).select(F.col("url_text").alias("url"),
                                        F.when(usable, F.col("latency")).alias("latency"))
    return nearest_rank_percentiles(timed, ["url"], "latency", count="lines").select(
        "url", "lines", "p50", "p95", "p99")


def hit_count(lines: DataFrame) -> DataFrame:
    """(url, hits) over lines with 6+ fields and a URL starting with '/'."""
    hit = (F.col("n_fields") >= 6) & F.col("url_text").startswith("/")
    hits = access_fields(lines).groupBy(F.col("url_text").alias("url")).agg(
        F.count(F.when(hit, 1)).alias("hits"))
    return hits.where(F.col("hits") > 0)


def latency_trend(lines: DataFrame, hours: int = 24) -> DataFrame:
    """(url, bucket_start, mean_latency, baseline): the mean per five minutes
    beside the URL's mean over the hours before. Both come from sums per URL
    and five minutes, so a hot URL is one row for each."""
    parts = with_fields(lines, " ")
    day, minute = field(F.col("fields"), 0), field(F.col("fields"), 1)
    shape = day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & minute.rlike(r"^[0-9]{2}:[0-9]{2}\z")
    timed = access_fields(with_minute_time(parts, F.concat_ws(" ", day, minute), "-", "_ts",
                                           bucket_start="bucket_start", shape_ok=shape))
    usable = (access_status() == "ok") & F.col("_ts").isNotNull()
    sums = timed.groupBy(F.col("url_text").alias("url"), "bucket_start").agg(
        F.sum(F.when(usable, F.col("latency").cast("long"))).alias("_sum"),
        F.count(F.when(usable, 1)).alias("_n")).where(F.col("_n") > 0)
    before = Window.partitionBy("url").orderBy(F.unix_seconds("bucket_start")).rangeBetween(-hours * 3600, -1)
    return sums.withColumn("_sum_before", F.sum("_sum").over(before)).withColumn(
        "_n_before", F.sum("_n").over(before)).select(
        "url", "bucket_start", F.expr("_sum div _n").alias("mean_latency"),
        F.expr("_sum_before div _n_before").alias("baseline"))


def url_latency_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean latency per URL and five minutes beside that of the day before, to spot slowdowns."""
    return latency_trend(access_lines(spark, tables_dir))


def pairwise_latency(lines: DataFrame) -> DataFrame:
    """(url, latency): per URL, valid latencies folded in file order (path,
    line_no) with r = (r + x) / 2 truncated; plus ('NAN', 1) when any line is
    invalid."""
    parsed = access_fields(lines).withColumn("status", access_status())
    ok = F.col("status") == "ok"
    # One pass counts valid lines per URL (which URLs need the chunked fold)
    # and invalid lines (the flag); the small result is written once and read
    # by both, so the lines are scanned once more, by the fold itself.
    per_url = parsed.groupBy(F.when(ok, F.col("url_text")).alias("url")).agg(
        F.count(F.when(ok, 1)).alias("_n"), F.count(F.when(~ok, 1)).alias("_bad"))
    per_url = checkpoint_table(per_url, lines.sparkSession, "pairwise-urls")
    valid = parsed.where(ok).select(F.col("url_text").alias("url"), "path", "line_no", "latency")
    folded = pairwise_fold(valid, key="url", order=["path", "line_no"], value="latency",
                           result="latency", key_counts=per_url.where(F.col("_n") > 0).select("url", "_n"))
    flag = (per_url.agg(F.sum("_bad").alias("_bad")).where(F.col("_bad") > 0)
            .select(F.lit("NAN").alias("url"), F.lit(1).cast("long").alias("latency")))
    return folded.unionByName(flag)


def url_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mean_latency(access_lines(spark, tables_dir))


def url_latency_pairwise(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pairwise_latency(access_lines(spark, tables_dir))


def url_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latency_percentiles(access_lines(spark, tables_dir))


def url_hit_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hit_count(access_lines(spark, tables_dir))


def access_log_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed (url, latency_ms) per line with status 'ok', 'arity' or 'invalid'."""
    return parse_access_log(access_lines(spark, tables_dir))


def run_url_latency(spark: SparkSession, tables_dir: str, out_path: str) -> dict:
    """Write '(url,mean_latency)' lines and report the lines left out."""
    lines = access_lines(spark, tables_dir)
    write_pair_text(mean_latency(lines), "url", "mean_latency", out_path)
    fields = access_fields(lines)
    left_out = fields.where((F.col("n_fields") < 6) | F.col("latency").isNull()).count()
    return {"left_out": left_out}


def run_url_latency_pairwise(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    write_pair_text(pairwise_latency(access_lines(spark, tables_dir)), "url", "latency", out_path)


_ACCESS = f"""
WITH s AS (SELECT path, line_no, {fields('value', ' ')} AS f FROM access_lines),
a AS (SELECT path, line_no, len(f) AS n, f[5] AS url, {int32("split_part(f[6], 'm', 1)")} AS lat FROM s)
"""

# Expected results as DuckDB SQL over access_lines.
ACCESS_LOG_LOAD_SQL = _ACCESS + """
, t AS (SELECT *, CASE WHEN n < 6 THEN 'arity'
                       WHEN NOT starts_with(url, '/') OR lat IS NULL THEN 'invalid' ELSE 'ok' END AS status FROM a)
SELECT path, line_no, CASE WHEN status = 'ok' THEN url END AS url,
       CASE WHEN status = 'ok' THEN lat END AS latency_ms, status FROM t
"""

URL_LATENCY_SQL = _ACCESS + """
SELECT url, CAST(sum(lat) AS BIGINT) // count(*) AS mean_latency FROM a
WHERE n >= 6 AND lat IS NOT NULL GROUP BY url
"""

URL_LATENCY_PERCENTILES_SQL = _ACCESS + """
, v AS (SELECT url, lat, count(*) AS c FROM a WHERE n >= 6 AND lat IS NOT NULL GROUP BY ALL),
r AS (SELECT *, sum(c) OVER (PARTITION BY url ORDER BY lat) AS run, sum(c) OVER (PARTITION BY url) AS total FROM v)
SELECT url, CAST(max(total) AS BIGINT) AS lines,
       min(lat) FILTER (WHERE run >= (50 * total + 99) // 100) AS p50,
       min(lat) FILTER (WHERE run >= (95 * total + 99) // 100) AS p95,
       min(lat) FILTER (WHERE run >= (99 * total + 99) // 100) AS p99
FROM r GROUP BY url
"""

URL_HIT_COUNT_SQL = _ACCESS + """
SELECT url, count(*) AS hits FROM a WHERE n >= 6 AND starts_with(url, '/') GROUP BY url
"""

URL_LATENCY_PAIRWISE_SQL = _ACCESS + """
, v AS (SELECT * FROM a WHERE n >= 6 AND starts_with(url, '/') AND lat IS NOT NULL)
SELECT url, list_reduce(list(CAST(lat AS BIGINT) ORDER BY path, line_no),
                        lambda r, x: CAST(trunc((r + x) / 2) AS BIGINT)) AS latency
FROM v GROUP BY url
UNION ALL
SELECT 'NAN', 1 WHERE EXISTS (SELECT 1 FROM a WHERE NOT (n >= 6 AND starts_with(url, '/') AND lat IS NOT NULL))
"""

URL_LATENCY_TREND_SQL = f"""
WITH p AS (SELECT {fields("value", " ")} AS f FROM access_lines),
t AS (SELECT f[5] AS url, {int32("split_part(f[6], 'm', 1)")} AS ms,
             CASE WHEN regexp_full_match(f[1], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND regexp_full_match(f[2], '[0-9]{{2}}:[0-9]{{2}}')
                  THEN try_strptime(f[1] || ' ' || f[2], '%Y-%m-%d %H:%M') END AS ts
      FROM p WHERE len(f) >= 6 AND starts_with(f[5], '/')),
b AS (SELECT url, {bucket_start("ts")} AS bucket_start, CAST(sum(ms) AS BIGINT) AS s, count(*) AS n
      FROM t WHERE ms IS NOT NULL AND ts IS NOT NULL GROUP BY ALL)
SELECT b.url, b.bucket_start, any_value(b.s) // any_value(b.n) AS mean_latency,
       CAST(sum(o.s) AS BIGINT) // CAST(sum(o.n) AS BIGINT) AS baseline
FROM b LEFT JOIN b o ON o.url = b.url AND o.bucket_start < b.bucket_start
     AND o.bucket_start >= b.bucket_start - INTERVAL 24 HOUR
GROUP BY b.url, b.bucket_start
"""
