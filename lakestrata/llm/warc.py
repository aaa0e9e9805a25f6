"""Pages kept as WARC archives, with an index of all captures in order of URL and time.

An archive is a folder of plain WARC files, written and read by Spark's text source, so it may lie
in any store that Spark reaches.  Every record starts with the archive's own id, which no payload
can hold as the id is drawn afterwards; reading splits the files at that line, at any size and in parallel.
A payload of ``LEAST_BYTES`` or more that several pages share is written once, as the
response of the page with the smallest id; the others are revisits that refer to it.

The index is merged from sorted runs.  Each task sorts the captures it read and writes them as a run.
The order is then cut into ranges, and the task of a range merges its pieces of all runs with a
loser tree: each capture that goes out costs one comparison per level of the tree.  Captures of one URL may
spread over many ranges, as time and record id are part of the order.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakestrata.llm.common import discard, stored, unused
from lakestrata.llm.url_filter import url_host
from lakestrata.operators.joins import look_up

LEAST_BYTES = 100
LINE, GAP = "\r\n", "\r\n\r\n"
HTTP = f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{GAP}"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ORDER = ["url_key", "captured_at", "record_id"]
_BATCH = 10_000


def _start(archive: str) -> str:
    return f"WARC/1.1{LINE}WARC-Warcinfo-ID: <urn:uuid:{archive}>{LINE}"


def _first_pages(pages: DataFrame, least_bytes: int) -> DataFrame:
    """The pages whose payload is that of a page with a smaller id, as (``id``, ``digest``, ``first``)."""
    own = stored(pages, "page-digests")
    shared = own.where(F.col("size") >= least_bytes).groupBy("digest").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("held")
    )
    shared = stored(shared.where("held > 1 AND first IS NOT NULL"), "shared-payloads")
    again = look_up(own.select("id", "digest"), shared, ["digest"], "held")
    again = stored(again.where("first IS NOT NULL AND NOT id <=> first").distinct(), "revisits")
    discard(own, shared)
    return again


def write_archive(
    pages: DataFrame,
    path: str,
    page_id: str = "page_id",
    url: str = "url",
    payload: str = "html",
    captured_at: Column | None = None,
    least_bytes: int = LEAST_BYTES,
) -> None:
    """Write one record per row into the new folder ``path``.

    ``captured_at`` is when each page was fetched; by default, now.  A null payload is empty, a null URL
    is left out of its record.  Rows that repeat a page are each written; those with the id that has the
    smallest of a shared payload are all responses.  A page without id refers to others but is never
    referred to.
    """
    spark, archive = pages.sparkSession, str(uuid.uuid4())
    body = F.coalesce(F.col(payload), F.lit(""))
    digest = F.sha2(body, 256)
    again = _first_pages(
        pages.select(F.col(page_id).alias("id"), digest.alias("digest"), F.octet_length(body).alias("size")), least_bytes
    )
    first = unused(pages, "first_page")
    revisits = again.toDF("_again_id", "_again_digest", first)
    rows = pages.join(revisits, F.col(page_id).eqNullSafe(F.col("_again_id")) & (digest == F.col("_again_digest")), "left")
    revisit = F.col(first).isNotNull()
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(LINE))
    target = F.regexp_replace(F.regexp_replace(url, "\r", "%0D"), "\n", "%0A")
    when = F.date_format(F.current_timestamp() if captured_at is None else captured_at, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    page = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    block = F.when(revisit, F.lit(HTTP)).otherwise(F.concat(F.lit(HTTP), body))
    record = F.concat(
        F.lit(_start(archive)),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", page(page_id)),
        F.coalesce(field("WARC-Target-URI", target), F.lit("")),
        F.coalesce(field("WARC-Date", when), F.lit("")),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), digest)),
        field("Payload-Length", F.octet_length(body).cast("string")),
        F.when(revisit, F.concat(field("WARC-Refers-To", page(first)), field("WARC-Profile", F.lit(PROFILE)))).otherwise(""),
        field("Content-Type", F.lit("application/http; msgtype=response")),
        field("Content-Length", F.octet_length(block).cast("string")),
        F.lit(LINE), block,
    )
    rows.select(record).write.option("lineSep", GAP).text(f"{path}/records")
    about = f"format: WARC File Format 1.1{LINE}"
    info = (
        f"WARC/1.1{LINE}WARC-Type: warcinfo{LINE}WARC-Record-ID: <urn:uuid:{archive}>{LINE}"
        f"Content-Type: application/warc-fields{LINE}Content-Length: {len(about)}{GAP}{about}"
    )
    spark.range(1).select(F.lit(info)).write.option("lineSep", GAP).text(f"{path}/info")
    discard(again)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records as written: ``record_type``, ``record_id``, ``url``, ``captured_at``, ``payload_digest``,
    ``payload_bytes``, ``refers_to`` and ``payload`` (empty for revisits)."""
    info = spark.read.text(f"{path}/info", wholetext=True).first()[0]
    archive = info.split("<urn:uuid:", 1)[1].split(">", 1)[0]
    rows = spark.read.option("lineSep", _start(archive)).text(f"{path}/records").where("value != ''")
    value = F.col("value")
    head = F.substring_index(value, GAP, 1)
    fields = F.str_to_map(head, F.lit(LINE), F.lit(": "))
    rows = rows.select(fields.alias("f"), F.substr(value, F.length(head) + len(GAP) + 1).alias("block"))
    start = F.locate(GAP, F.col("block")) + len(GAP)
    return rows.select(
        F.col("f")["WARC-Type"].alias("record_type"),
        F.col("f")["WARC-Record-ID"].alias("record_id"),
        F.col("f")["WARC-Target-URI"].alias("url"),
        F.col("f")["WARC-Date"].alias("captured_at"),
        F.substring_index(F.col("f")["WARC-Payload-Digest"], ":", -1).alias("payload_digest"),
        F.col("f")["Payload-Length"].cast("long").alias("payload_bytes"),
        F.col("f")["WARC-Refers-To"].alias("refers_to"),
        F.substr("block", start, F.length("block") - start + 1 - len(GAP)).alias("payload"),
    )


def page_of(record_id: Column) -> Column:
    """The page id in a record's id; null if it has none."""
    own = F.regexp_extract(record_id, "^<urn:page:(.*)>$", 1)
    return F.when(own != "", own)


def url_key(url: Column) -> Column:
    """The URL without scheme, its host's labels reversed, so that a domain's captures stand together."""
    rest = F.coalesce(F.regexp_extract(url, "://[^/?#]*(.*)$", 1), F.lit(""))
    return F.concat(F.array_join(F.reverse(F.split(url_host(url), r"\.")), ","), F.lit(")"), rest)


def merged(runs: list[list]) -> Iterator[tuple[int, int]]:
    """The places (run, position) of all values of ascending runs, in ascending order of the values."""
    count = len(runs)
    # an exhausted run loses to all others
    heads = [(not run, run[0] if run else None, k) for k, run in enumerate(runs)]
    ats, losers = [0] * count, [0] * count

    def play(node: int) -> int:
        if node >= count:
            return node - count
        a, b = play(2 * node), play(2 * node + 1)
        winner, losers[node] = (a, b) if heads[a] < heads[b] else (b, a)
        return winner

    best = play(1) if count > 1 else 0
    while count and not heads[best][0]:
        yield best, ats[best]
        ats[best] += 1
        run, at = runs[best], ats[best]
        heads[best] = (False, run[at], best) if at < len(run) else (True, None, best)
        node = (best + count) // 2
        while node:
            if heads[losers[node]] < heads[best]:
                best, losers[node] = losers[node], best
            node //= 2


def _merge_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of one range in order.  They arrive as pieces of runs; each descent starts another run."""
    filled = [b for b in batches if b.num_rows]
    if not filled:
        return
    table = pa.Table.from_batches(filled)
    keys = list(zip(*(table.column(c).to_pylist() for c in ORDER)))
    starts = [0, *(i for i in range(1, len(keys)) if keys[i] < keys[i - 1]), len(keys)]
    runs = [keys[a:b] for a, b in zip(starts, starts[1:])]
    order = [starts[run] + at for run, at in merged(runs)]
    for at in range(0, len(order), _BATCH):
        yield from table.take(order[at : at + _BATCH]).combine_chunks().to_batches()


def capture_index(records: DataFrame) -> DataFrame:
    """All records without their payloads, ordered by ``url_key``, ``captured_at`` and ``record_id``.

    ``intact`` tells whether the payload that was read has the length and digest that its record states;
    of revisits it says nothing (null).  Records without URL or time come first.
    """
    whole = (F.sha2("payload", 256) == F.col("payload_digest")) & (F.octet_length("payload") == F.col("payload_bytes"))
    captures = records.select(
        url_key(F.col("url")).alias("url_key"),
        F.coalesce("captured_at", F.lit("")).alias("captured_at"),
        *[c for c in records.columns if c not in ("payload", "captured_at")],
        F.when(F.col("record_type") == "response", whole).alias("intact"),
    )
    runs = stored(captures.sortWithinPartitions(*ORDER), "capture-runs")
    return runs.repartitionByRange(*ORDER).mapInArrow(_merge_range, runs.schema)
