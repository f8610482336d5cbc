"""Sending rendered payloads to a push gateway.

Each push group is sent by one task, in time order, so a retried task resends
the same absolute values in the same order (at-least-once delivery is
harmless). The transport is injectable: tests pass one that records
requests in files instead of opening connections.
"""

from __future__ import annotations

import re
import urllib.request
from collections.abc import Callable
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetry_frames.functions.exposition import push_path

Transport = Callable[[str, str, bytes], None]
CONTENT_TYPE = "text/plain; version=0.0.4; charset=utf-8"


def gateway_url(address: str = "127.0.0.1:9091", protocol: str = "http") -> str:
    """Validate the gateway address and protocol before any job starts."""
    if protocol.lower() not in ("http", "https"):
        raise ValueError(f"unsupported push protocol {protocol!r}")
    if re.search(r"\s", address) or not address:
        raise ValueError(f"invalid push gateway address {address!r}")
    url = f"{protocol}://{address}"
    parts = urlsplit(url)
    if not parts.hostname:
        raise ValueError(f"invalid push gateway address {address!r}")
    return url


def http_transport(method: str, url: str, body: bytes) -> None:
    """POST (or other method) one body with the exposition content type."""
    req = urllib.request.Request(url, data=body, method=method, headers={"Content-Type": CONTENT_TYPE})
    with urllib.request.urlopen(req, timeout=30) as resp:
        if resp.status >= 300:
            raise OSError(f"push to {url} failed with HTTP {resp.status}")


def push_requests(pushes: DataFrame, base_url: str | Column, time_col: str = "snapshot_ts") -> DataFrame:
    """The requests a push job sends: one POST per push, ordered per group.

    ``base_url`` is one gateway for all, or a Column with each push's own. ``order`` numbers the pushes of one group at one gateway by ``(time, emitter_id)``; ties
    between emitters sharing a group are broken by ``emitter_id``.
    """
    from pyspark.sql import Window

    base = F.lit(base_url) if isinstance(base_url, str) else F.regexp_replace(base_url, r"/+\z", "")
    with_path = pushes.withColumn("_path", push_path("job", "group_key")).withColumn("_url", F.concat(base, "_path"))
    # Order numbers come from a narrow projection (no bodies), then join back on the push identity.
    w = Window.partitionBy("_url").orderBy(time_col, "emitter_id")
    order = (with_path.select("_url", time_col, "emitter_id")
             .withColumn("order", F.row_number().over(w)))
    return (with_path.join(order, ["_url", time_col, "emitter_id"])
            .select("emitter_id", time_col, "job", "group_key", F.lit("POST").alias("method"),
                    F.col("_url").alias("url"), F.col("_path").alias("path"),
                    "order", "body"))


def push_add(pushes: DataFrame, address: str | Column = "127.0.0.1:9091", protocol: str = "http",
             transport: Transport | None = None, time_col: str = "snapshot_ts") -> None:
    """POST each body to its group path; one task per group, in time order within it.

    ``address`` is one gateway for all pushes, or a Column with the URL of each push's own (``push_url`` of the sink settings).
    """
    base = gateway_url(address, protocol) if isinstance(address, str) else address
    send_requests(push_requests(pushes, base, time_col), transport)


def send_requests(requests: DataFrame, transport: Transport | None = None) -> None:
    """Hand every request of ``push_requests`` to ``transport(method, url, body)``, those to one URL in order."""
    send = transport or http_transport

    def send_partition(rows):
        for r in rows:
            send(r["method"], r["url"], r["body"].encode("utf-8"))

    (requests.repartition("url").sortWithinPartitions("url", "order")
     .select("method", "url", "body").foreachPartition(send_partition))
