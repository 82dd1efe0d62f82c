"""Fetch JSON arrays from REST endpoints on the executors."""

import io
import json
import re
from collections.abc import Iterator, Sequence
from itertools import islice
from typing import TextIO
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from leadlake.entities import Feed
from leadlake.sources.json_lines import cast_fields, parse_json_fields

# Number of records requested per API call.
FETCH_LIMIT = 1000
TIMEOUT_SECONDS = 60
_URL_SCHEMES = ("http://", "https://", "file:/")
_READ_CHUNK_CHARS = 1 << 20
_LINES_PER_BATCH = 10_000
_SPACE = re.compile(r"[ \t\r\n]*")
_SEPARATOR = re.compile(r"[ \t\r\n]*([,\]])")


def fetch_lines(
    spark: SparkSession,
    urls: Sequence[str],
    limit: int = FETCH_LIMIT,
    capped: bool = False,
) -> DataFrame:
    """Fetch the JSON array at each URL and return one `line` of raw JSON per element.

    `{limit}` in a URL is substituted, as in `https://api.example/payments?limit={limit}`. Records beyond the limit
    are kept unless `capped` is set. Each URL is streamed in its own task; Spark retries a failed request before
    failing the job. Any Spark-readable path to a saved response can be passed instead of a URL.
    """
    sources = [url.replace("{limit}", str(limit)) for url in urls]
    request_urls = [source for source in sources if source.startswith(_URL_SCHEMES)]
    saved_paths = [source for source in sources if not source.startswith(_URL_SCHEMES)]

    def parse_response(stream: TextIO) -> Iterator[pa.RecordBatch]:
        elements = islice(iter_array_elements(stream), limit if capped else None)
        while lines := list(islice(elements, _LINES_PER_BATCH)):
            yield pa.record_batch({"line": lines})

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for url_index in (
            url_index for batch in batches for url_index in batch["id"].to_pylist()
        ):
            with urlopen(request_urls[url_index], timeout=TIMEOUT_SECONDS) as response:
                yield from parse_response(io.TextIOWrapper(response, "utf-8"))

    def parse_saved_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for body in (body for batch in batches for body in batch["value"]):
            yield from parse_response(io.StringIO(body.as_py()))

    fetched_df = spark.range(
        len(request_urls), numPartitions=max(len(request_urls), 1)
    ).mapInArrow(fetch_partition, "line string")
    return fetched_df.union(
        spark.read.text(saved_paths, wholetext=True).mapInArrow(
            parse_saved_files, "line string"
        )
    )


def fetch_records(
    spark: SparkSession, feed: Feed, urls: Sequence[str], limit: int = FETCH_LIMIT
) -> DataFrame:
    """Preview a feed: fetch at most `limit` records per URL, with its declared fields as typed columns."""
    return parse_json_fields(fetch_lines(spark, urls, limit, capped=True)).select(
        *cast_fields(feed.fields)
    )


def iter_array_elements(
    stream: TextIO, chunk_size: int = _READ_CHUNK_CHARS
) -> Iterator[str]:
    """Yield the raw text of each JSON array element as a single line, reading the stream incrementally."""
    decoder = json.JSONDecoder(parse_int=str, parse_float=str)
    buffer = ""
    while len(buffer.strip()) < 2 and (chunk := stream.read(chunk_size)):
        buffer += chunk
    buffer = buffer.lstrip()
    if not buffer.startswith("["):
        raise ValueError("An endpoint did not return a JSON array")
    offset, separator = 1, _SEPARATOR.match(buffer, 1)
    while not (separator and separator[1] == "]"):
        start = _SPACE.match(buffer, offset).end()
        try:
            end = decoder.raw_decode(buffer, start)[1]
            separator = _SEPARATOR.match(buffer, end)
        except json.JSONDecodeError:
            separator = None
        if separator:
            yield buffer[start:end].replace("\r", " ").replace("\n", " ")
            offset = separator.end()
        elif chunk := stream.read(max(chunk_size, len(buffer) - offset)):
            buffer, offset = buffer[offset:] + chunk, 0
        else:
            raise ValueError("An endpoint's JSON array is broken or cut off")
    if (buffer[separator.end() :] + stream.read()).strip():
        raise ValueError("An endpoint returned more than one JSON array")
