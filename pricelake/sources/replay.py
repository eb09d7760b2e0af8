"""A transport that answers requests from recorded attempts, to repeat past runs exactly."""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators.joins import join_small
from pricelake.sources.http import Request, Response, source_requests

ANSWER = ["attempt", "response_id", "requested_at", "status_code", "body", "error"]


def replay_transport(request: Request, timeout: float) -> Response:
    """The recorded answer to this attempt; a timeout when there is none."""
    answers = [a for a in request.context or [] if a["attempt"] == request.attempt]
    if not answers:
        return Response(None, None, f"no answer within {timeout:g} s for url: {request.url}", None)
    answer = max(answers, key=lambda a: a["response_id"])
    return Response(answer["status_code"], answer["body"], answer["error"], answer["requested_at"])


def recorded_requests(fetch_log: DataFrame, sources: DataFrame) -> DataFrame:
    """Every recorded run as its source's plan of today, each request with its recorded answers.

    Runs of sources that are unknown or can't be fetched have no requests.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    runs = fetch_log.groupBy("run_id").agg(F.min("logical_date").alias("logical_date"), F.min("source_name").alias("source_name"))
    answers = fetch_log.groupBy("run_id", "request_seq").agg(F.collect_list(F.struct(*ANSWER)).alias("context"))
    planned = join_small(runs, source_requests(sources), "source_name", "inner")
    return planned.join(answers, ["run_id", "request_seq"], "left").repartition("run_id")
