"""Fetching queued GET requests on the executors.

Requests are spread over partitions and each partition opens one HTTP session
(connection reuse), sends every request with a client identification header
and a timeout, and lands status, body and error per request.  Failures never
raise: an HTTP error status, a refused connection or a timeout becomes a row
with a NULL body and the error kind.  There is no retry here; retries are new
queued requests.

The transport is a parameter, so tests can answer requests without a network.
A replay answers them from responses that were recorded before: each request is
joined with its own recording, so nothing passes through the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rookery.operators.keys import dense_ids
from rookery.sources.tables import stored_or_none

# Client identification sent with every request; the API refuses anonymous clients.
DEFAULT_HEADERS = {"User-Agent": "rookery-loader (data engineering; contact: data-team@example.org)"}
DEFAULT_TIMEOUT_S = 10.0
# Characters of bodies that a task gathers before it hands them to the writer.
HANDED_OVER = 32_000_000

FETCH_SCHEMA = (
    "fetch_id bigint, request_id bigint, batch_id string, kind string, entity string, url string, "
    "status int, body string, error string, requested_at timestamp_ntz, fetched_at timestamp_ntz, "
    "landed_at timestamp_ntz"
)

# A transport answers one GET: (session, url, headers, timeout) -> (status, body, error).
Transport = Callable[[object, str, dict, float], tuple]


def requests_transport(session, url: str, headers: dict, timeout: float) -> tuple:
    """GET with ``requests``: body only for a 2xx answer; error is http, connection or timeout."""
    import requests

    try:
        resp = session.get(url, headers=headers, timeout=timeout)
    except requests.exceptions.Timeout:
        return None, None, "timeout"
    except requests.exceptions.ConnectionError:
        return None, None, "connection"
    except requests.exceptions.RequestException:
        return None, None, "connection"
    if 200 <= resp.status_code < 300:
        return resp.status_code, resp.text, None
    return resp.status_code, None, "http"


def replay_transport(recording, url: str, headers: dict, timeout: float) -> tuple:
    """Answers a GET from its recording (status, body, error); without one it times out."""
    if "User-Agent" not in headers:
        return 403, None, "http"  # as the API does
    if recording is None:
        return None, None, "timeout"
    return recording["status"], recording["body"], recording["error"]


def recordings(responses: DataFrame) -> DataFrame:
    """request_id and recording: the newest landed response to each request; copies count once."""
    return responses.where("request_id is not null").groupBy("request_id").agg(
        F.max_by(F.struct("status", "body", "error", "fetched_at"), F.struct("fetched_at", "fetch_id")).alias("recording"))


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _new_session():
    import requests

    return requests.Session()


def fetch_partitions(transport: Transport, headers: dict, timeout: float,
                     session_factory: Callable[[], object]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        session = session_factory()

        def landed(out: list[dict]) -> pd.DataFrame:
            frame = pd.DataFrame(out, columns=[c.split()[0] for c in FETCH_SCHEMA.split(", ")])
            frame["landed_at"] = pd.Timestamp(_now())  # when the rows are handed to the writer
            return frame.astype({"status": "Int32"})

        try:
            for pdf in batches:
                out, size = [], 0
                for row in pdf.itertuples(index=False):
                    recording = getattr(row, "recording", None)
                    through = recording if hasattr(row, "recording") else session
                    status, body, error = transport(through, row.url, headers, timeout)
                    size += len(body or "")
                    out.append({
                        "fetch_id": row.fetch_id, "request_id": row.request_id, "batch_id": row.batch_id, "kind": row.kind,
                        "entity": row.entity, "url": row.url, "status": status, "body": body,
                        "error": error, "requested_at": row.requested_at,
                        "fetched_at": recording["fetched_at"] if recording else _now(),
                    })
                    if size >= HANDED_OVER:
                        yield landed(out)
                        out, size = [], 0
                if out:
                    yield landed(out)
        finally:
            close = getattr(session, "close", None)
            if close:
                close()
    return run


def fetch_payloads(requests_df: DataFrame, partitions: int | None = None,
                   headers: dict | None = None, timeout: float = DEFAULT_TIMEOUT_S,
                   transport: Transport = requests_transport,
                   session_factory: Callable[[], object] = _new_session, first_id: int = 1,
                   recorded: DataFrame | None = None) -> DataFrame:
    """One response row per queued request, numbered from ``first_id`` in request order.

    With ``recorded``, landed responses of an earlier run, a ``transport`` such
    as :func:`replay_transport` gets the recording of each request instead of a
    session, and answers keep the time at which they first came.

    ``partitions`` bounds the number of concurrent HTTP sessions.  Every action
    on the result sends the requests; :func:`land_responses` does so once.
    """
    cols = requests_df.select("request_id", "batch_id", "kind", "entity", "url", "requested_at")
    cols = dense_ids(cols, "fetch_id", [], ["requested_at", "request_id"])
    cols = cols.withColumn("fetch_id", F.col("fetch_id") + F.lit(first_id - 1))
    if recorded is not None:
        cols = cols.join(recordings(recorded), "request_id", "left")
    if partitions:
        cols = cols.repartition(partitions)
    fn = fetch_partitions(transport, headers or DEFAULT_HEADERS, timeout, session_factory)
    return cols.mapInPandas(fn, FETCH_SCHEMA)


def land_responses(requests_df: DataFrame, path: str, **options) -> DataFrame:
    """Send every queued request, add the responses to the landing table at ``path`` and return them from there.

    ``options`` are those of :func:`fetch_payloads`.  Ids continue from the
    highest one landed before.  Only a task that fails and is run again repeats
    its requests, and even then each lands once.
    """
    spark = requests_df.sparkSession
    landed = stored_or_none(spark, path)
    first_id = 1 + ((landed.agg(F.max("fetch_id")).first()[0] or 0) if landed is not None else 0)
    fetch_payloads(requests_df, first_id=first_id, **options).write.mode("append").parquet(path)
    return spark.read.parquet(path).where(F.col("fetch_id") >= first_id)
