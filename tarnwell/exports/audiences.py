"""Upload extracts to an external audience service as batched JSON requests.

The service identifies users by the SHA-256 of their normalized email address. Only users who have
consented are sent, and raw email addresses and ids never leave the lake. Requests are persisted to
an outbox before sending, so a retry sends an identical payload with the same request id.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    format_string,
    inline,
    lit,
    map_from_arrays,
    min_by,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    when,
)

from tarnwell.definitions import Entity
from tarnwell.exports.configured import ExportConfig
from tarnwell.exports.serving import exportable_rows
from tarnwell.functions.sql import column
from tarnwell.functions.values import normalize_text
from tarnwell.sources.scratch import materialize

# Called with the request id and body. The service should treat the id as an idempotency key.
Transport = Callable[[str, str], None]

_MEMBERSHIPS_TYPE = "array<struct<audience: string, attributes: map<string, double>>>"
_EMAIL_PATTERN = r"\A[^@\s]+@[^@\s]+\z"


def audience_members(
    configs: Mapping[str, ExportConfig],
    history_df: DataFrame,
    contacts_df: DataFrame,
    entity: Entity,
) -> DataFrame:
    """Return ``(audience, hashed_email, attributes)`` for all configs in one pass over the features.

    ``contacts_df`` must contain the entity id, ``email`` and ``consent``. If audience members share
    an email address, the attributes of the one with the smallest id are used.
    """
    email = normalize_text(col("email"))
    eligible_contacts_df = contacts_df.filter(
        col("consent") & email.rlike(_EMAIL_PATTERN)
    ).select(entity.id_column, sha2(email, 256).alias("hashed_email"))
    memberships = []
    for name, config in configs.items():
        values = array(*(column(feature).cast("double") for feature in config.columns))
        attributes = map_from_arrays(lit(list(config.columns.values())), values)
        memberships.append(when(config.selects, struct(lit(name), attributes)))
    matched_audiences = array_compact(array(*memberships).cast(_MEMBERSHIPS_TYPE))
    return (
        exportable_rows(history_df, entity)
        .join(eligible_contacts_df, entity.id_column)
        .select(entity.id_column, "hashed_email", inline(matched_audiences))
        .groupBy("audience", "hashed_email")
        .agg(min_by("attributes", entity.id_column).alias("attributes"))
    )


def build_upload_requests(members_df: DataFrame, members_per_request: int) -> DataFrame:
    """Batch members into ``(audience, request_id, members, body)`` rows within the service's limit.

    Each audience is hashed into buckets in proportion to its size, to avoid sorting or collecting
    an entire audience. A bucket that exceeds the limit is split across multiple requests.
    """
    members_df = materialize(members_df, "audience-members")
    num_buckets = ceil(count("*") / (0.8 * members_per_request))
    # Safe to broadcast: one row per export config, and the number of configs is bounded.
    bucket_counts_df = members_df.groupBy("audience").agg(num_buckets.alias("groups"))
    member_json = to_json(struct("hashed_email", "attributes"))
    batch_starts = sequence(lit(1), size("listed"), lit(members_per_request))
    audience_json = expr("btrim(to_json(array(audience)), '[]')")
    body = format_string(
        '{"audience":%s,"operation":"add","members":[%s]}',
        audience_json,
        array_join("chunk", ","),
    )
    return (
        members_df.join(broadcast(bucket_counts_df), "audience")
        .groupBy("audience", expr("pmod(xxhash64(hashed_email), groups)"))
        .agg(sort_array(collect_list(member_json)).alias("listed"))
        .withColumn("start", explode(batch_starts))
        .withColumn("chunk", F.slice("listed", col("start"), members_per_request))
        .select("audience", size("chunk").alias("members"), body.alias("body"))
        .select("audience", sha2("body", 256).alias("request_id"), "members", "body")
    )


def deliver(outbox_df: DataFrame, send: Transport, connections: int = 8) -> None:
    """Send outbox requests at least once from the executors, with concurrency capped at ``connections``."""

    def send_partition(requests: Iterator[Row]) -> None:
        for request in requests:
            send(request.request_id, request.body)

    outbox_df.select("request_id", "body").repartition(connections).foreachPartition(
        send_partition
    )
