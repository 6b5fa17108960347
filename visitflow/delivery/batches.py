"""Encode and deliver batches of report rows submitted by senders.

Validation is all or nothing: a batch is *valid* only if every row passes.
"""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from visitflow.delivery.publishing import DeliveryError
from visitflow.delivery.receipts import attempt_outcome, with_parsed_response
from visitflow.delivery.records import normalize, normalize_report_rows
from visitflow.functions.json_writing import json_array_agg, json_object
from visitflow.operators.graphs import connected_components
from visitflow.operators.joins import lookup_join
from visitflow.reports import VISIT_TYPE
from visitflow.sinks.endpoints import (
    DEFAULT_TIMEOUT,
    Endpoint,
    Response,
    as_endpoint,
    post_requests,
)
from visitflow.sinks.stored_table import StoredTable
from visitflow.sources.tables import Source
from visitflow.workspace import materialize, new_temp_path, scratch_scope

log = logging.getLogger(__name__)

_ROW_IDS_PER_CHUNK = 4096
_ROUND_SIZE_PER_CONNECTION = 10_000
_NUM_LANES = 4096


def get_invalid_batch_ids(df: DataFrame) -> DataFrame:
    """Return the IDs of batches with at least one normalized row that failed validation."""
    return df.filter(F.col("problem").isNotNull()).select("batch_id").distinct()


def filter_valid_batches(df: DataFrame) -> DataFrame:
    """Return the normalized rows that belong to valid batches."""
    return lookup_join(df, get_invalid_batch_ids(df), ["batch_id"], "left_anti").drop(
        "problem"
    )


def encode_batches(df: DataFrame) -> DataFrame:
    """Return each normalized batch's row count, first invalid row ID and, if valid, JSON array.

    A batch's payload is a single value, so one task must assemble it. To minimize that task's work,
    rows of invalid batches are never encoded, and large valid batches are sorted and encoded in
    parallel chunks that the final task only has to concatenate.
    """
    invalid_batches = get_invalid_batch_ids(df).withColumn("unsound", F.lit(True))
    row_json = json_object(VISIT_TYPE.columns).alias("text")
    record = F.when(F.col("unsound").isNull(), F.struct("row_id", row_json))
    chunks = (
        lookup_join(df, invalid_batches, ["batch_id"], "left")
        .withColumn("piece", F.expr(f"row_id div {_ROW_IDS_PER_CHUNK}"))
        .repartition("batch_id", "piece")
        .groupBy("batch_id", "piece")
        .agg(
            F.count("*").alias("records"),
            F.min(F.when(F.col("problem").isNotNull(), F.col("row_id"))).alias(
                "bad_row_id"
            ),
            F.array_join(F.sort_array(F.collect_list(record))["text"], ",").alias(
                "text"
            ),
        )
    )
    payload = json_array_agg(F.col("text"), F.col("piece"))
    return chunks.groupBy("batch_id").agg(
        F.sum("records").alias("records"),
        F.min("bad_row_id").alias("first_bad_row_id"),
        F.when(F.min("bad_row_id").isNull(), payload).alias("payload"),
    )


def encode_batch_payloads(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Encode each valid batch as one JSON request body and write the payloads to ``target``.

    The directory must not already exist. The output is UTF-8 text with one payload per line.
    """
    batches = materialize(encode_batches(normalize_report_rows(spark, source)))
    batches.select("payload").dropna().write.text(
        target or new_temp_path(spark, "payloads")
    )
    return batches


def assign_batch_lanes(df: DataFrame) -> DataFrame:
    """Return (batch_id, lane), assigning batches that share a facility to the same lane."""
    batch_facilities = materialize(df.select("batch_id", "hoscode").distinct())
    batch_nodes = batch_facilities.groupBy("batch_id").agg(
        F.min("hoscode").alias("node")
    )
    edges = lookup_join(batch_facilities, batch_nodes, ["batch_id"]).select(
        "node", "hoscode"
    )
    lane = F.pmod(F.xxhash64(F.coalesce("component", "node")), F.lit(_NUM_LANES))
    batch_components = lookup_join(
        batch_nodes, connected_components(edges), ["node"], "left"
    )
    return batch_components.select("batch_id", lane.alias("lane"))


class BatchSender:
    """Delivers batches and tracks the receiver's confirmations in ``state_dir``.

    ``receipts`` stores the status and response of every attempt, with the batch ID as
    ``request_id``. ``quarantine`` stores the raw rows of invalid batches.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self.spark = spark
        self.receipts = StoredTable(spark, f"{state_dir}/receipts")
        self.quarantine = StoredTable(spark, f"{state_dir}/quarantine", key=["row_id"])

    def deliver(
        self,
        report_rows: DataFrame,
        destination: Endpoint | str,
        timeout: float = DEFAULT_TIMEOUT,
        connections: int | None = None,
        requests_per_wave: int | None = None,
    ) -> int:
        """Post every valid, unconfirmed batch and return the number delivered.

        Receipts are persisted after each wave of requests, so at most one wave is resent if the run
        is killed. Raises ``DeliveryError`` if any valid batch remains unconfirmed; the call is safe
        to retry. A connection failure aborts the run.

        An older batch must never overwrite a newer one, so each facility's batches are sent oldest
        first over one connection. A rejected batch blocks the rest of its lane; other lanes continue.
        """
        endpoint = as_endpoint(destination)
        connections = connections or self.spark.sparkContext.defaultParallelism
        requests_per_wave = (
            requests_per_wave or connections * _ROUND_SIZE_PER_CONNECTION
        )
        with scratch_scope(self.spark):
            df = normalize(
                self._unconfirmed(report_rows), VISIT_TYPE, "row_id", "batch_id"
            )
            batches = materialize(encode_batches(df))
            invalid = batches.select("batch_id", "first_bad_row_id").dropna()
            self.quarantine.insert_new(lookup_join(report_rows, invalid, ["batch_id"]))

            lanes = materialize(
                assign_batch_lanes(lookup_join(df, invalid, ["batch_id"], "left_anti"))
            )
            requests = batches.join(lanes, "batch_id").selectExpr(
                "lane", "batch_id AS request_id", "payload AS request_body"
            )
            total, confirmed, blocked_lanes = lanes.count(), 0, []
            for wave in _split_by_id_range(
                requests, math.ceil(total / requests_per_wave)
            ):
                unblocked_requests = wave.filter(~F.col("lane").isin(blocked_lanes))
                stats = self._post(
                    unblocked_requests, endpoint, timeout, min(connections, total)
                )
                confirmed, blocked_lanes = (
                    confirmed + stats.confirmed,
                    blocked_lanes + stats.held_lanes,
                )
                if stats.unanswered:
                    break
        log.info("%d of %d batches confirmed", confirmed, total)
        if confirmed < total:
            raise DeliveryError(
                f"{total - confirmed} of {total} batches are still unconfirmed"
            )
        return confirmed

    def _unconfirmed(self, report_rows: DataFrame) -> DataFrame:
        if not self.receipts.exists():
            return report_rows
        confirmed = self.receipts.read().filter(F.col("outcome") == "delivered")
        batch_ids = confirmed.select(F.col("request_id").alias("batch_id"))
        return lookup_join(report_rows, batch_ids, ["batch_id"], "left_anti")

    def _post(
        self, requests: DataFrame, endpoint: Endpoint, timeout: float, connections: int
    ) -> Row:
        """Post the requests and persist their receipts.

        Returns a row with ``confirmed`` and ``unanswered`` counts and the blocked ``held_lanes``.
        """
        attempts = post_requests(
            requests, endpoint, timeout, connections, Response.is_confirmation
        )
        outcome = attempt_outcome(strict=F.lit(True))
        receipts = materialize(
            with_parsed_response(attempts).select(*attempts.columns, outcome)
        )
        self.receipts.append(receipts)
        is_delivered = F.col("outcome") == "delivered"
        stats = receipts.join(requests.select("request_id", "lane"), "request_id").agg(
            F.count_if(is_delivered).alias("confirmed"),
            F.count_if(F.col("status_code").isNull()).alias("unanswered"),
            F.collect_set(F.when(~is_delivered, F.col("lane"))).alias("held_lanes"),
        )
        return stats.first()


def _split_by_id_range(requests: DataFrame, num_waves: int) -> list[DataFrame]:
    """Range-partition requests by ID, oldest first, so each wave reads only its own partition."""
    if num_waves <= 1:
        return [requests] * num_waves
    partitioned = requests.repartitionByRange(num_waves, "request_id")
    with_wave_id = materialize(partitioned.withColumn("wave", F.spark_partition_id()))
    return [
        with_wave_id.filter(F.col("wave") == wave_id) for wave_id in range(num_waves)
    ]
