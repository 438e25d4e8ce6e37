"""Live paged portal fetch as a Spark Python Data Source.

The portal serves records ``page_size`` at a time for ``$limit``/``$offset``
queries with an optional ``$where`` filter. The source splits the pages across
``parallelism`` partitions: partition *i* of *n* requests pages *i*, *i + n*,
… on an executor until it meets an empty page or, if one is set, the
``max_rows`` cap. Requests ask for a stable order (``order``), without which pages could
overlap or leave gaps, and begin at ``start_offset``, where an earlier fetch ended. The
portal has no more rows after its first empty page, so the union of the
partitions is what one serial fetch would return. A short page does not end a
partition. Each task pauses ``pause * n`` seconds between its requests, which
keeps the overall request rate that of a serial fetch.

Throttled requests are repeated until they are answered. A request that fails in another way
raises after ``retries`` attempts, failing the job, so a partial fetch is never landed as if it
were complete.

Rows: ``page_offset`` (the offset requested), ``position`` (0-based index in
the page) and ``record`` (the record's JSON text, every key kept).

``url`` may also be a ``file://`` template with ``{offset}`` and ``{limit}``
placeholders, which reads stored pages instead of calling the portal.
"""

from __future__ import annotations

import json
import os
import time
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

SCHEMA = "page_offset long, position int, record string"
THROTTLED = 429
#: Seconds between repeats of a throttled request when the portal names none.
LONGEST_WAIT = 60


def fetch_page(
    url: str, limit: int, offset: int, where: str | None, timeout: float, retries: int, order: str = ":id"
) -> list:
    """One page of records as parsed JSON.

    A throttled request is repeated until it is answered, after the time the portal asks for or
    else a growing one; any other failure raises after ``retries`` attempts.
    """
    if url.startswith("file://"):
        # Stored pages end at the first empty page; like the portal, an offset
        # past the stored ones answers with no records.
        path = url[len("file://"):].format(offset=offset, limit=limit)
        if not os.path.exists(path):
            return []
        with open(path, encoding="utf-8") as f:
            return json.load(f)
    params = {"$limit": limit, "$offset": offset, "$order": order}
    if where:
        params["$where"] = where
    target = f"{url}?{urllib.parse.urlencode(params)}"
    failures = throttled = 0
    while True:
        try:
            with urllib.request.urlopen(target, timeout=timeout) as response:
                return json.loads(response.read().decode("utf-8"))
        except Exception as error:
            if isinstance(error, urllib.error.HTTPError) and error.code == THROTTLED:
                asked = (error.headers or {}).get("Retry-After", "")
                time.sleep(float(asked) if asked.isdigit() else min(2 ** throttled, LONGEST_WAIT))
                throttled += 1
                continue
            failures += 1
            if failures >= retries:
                raise
            time.sleep(2 ** (failures - 1))


class PortalPagesReader(DataSourceReader):
    def __init__(self, options: dict):
        self.url = options["url"]
        self.page_size = int(options.get("page_size", 1000))
        self.where = options.get("where")
        self.max_rows = int(options["max_rows"]) if options.get("max_rows") else None
        self.start_offset = int(options.get("start_offset", 0))
        self.order = options.get("order", ":id")
        self.pause = float(options.get("pause", 0.5))
        self.parallelism = int(options.get("parallelism", 4))
        self.timeout = float(options.get("timeout", 60))
        self.retries = int(options.get("retries", 3))

    def partitions(self):
        return [InputPartition(i) for i in range(self.parallelism)]

    def read(self, partition):
        n = self.parallelism
        page = partition.value
        while self.max_rows is None or page * self.page_size < self.max_rows:
            offset = self.start_offset + page * self.page_size
            records = fetch_page(
                self.url, self.page_size, offset, self.where, self.timeout, self.retries, self.order)
            if not records:
                return
            left = None if self.max_rows is None else self.max_rows - page * self.page_size
            for position, record in enumerate(records[:left]):
                yield (offset, position, json.dumps(record))
            page += n
            if self.pause:
                time.sleep(self.pause * n)


class PortalPages(DataSource):
    """``spark.read.format("portal_pages")`` after :func:`register`."""

    @classmethod
    def name(cls):
        return "portal_pages"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return PortalPagesReader(self.options)


def register(spark) -> None:
    """Make ``format("portal_pages")`` available in this session."""
    spark.dataSource.register(PortalPages)


def read_portal(spark, url: str, **options):
    """DataFrame of fetched records; see the module notes for the options."""
    register(spark)
    reader = spark.read.format("portal_pages").option("url", url)
    for key, value in options.items():
        if value is not None:
            reader = reader.option(key, str(value))
    return reader.load()
