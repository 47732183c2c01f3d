"""Delivering documents against a record of a search service's answers.

A delivery can so be repeated without the service: the documents take the same
way as to a live one, in the same batches, with the same retries.
"""

from __future__ import annotations

import json
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfill.operators.positions import with_batches
from docfill.schemas import BATCH_SIZE
from docfill.sinks.bulk import deliver_all


class RecordedService:
    """A transport that gives the recorded answers in the column ``answers``.

    A document's first request gets the answer to attempt 1, and so on; where
    none is recorded, it gets none.
    """

    def __init__(self) -> None:
        self.answers: dict[str, dict[int, dict]] = {}
        self.attempts: dict[str, int] = {}

    def ensure_index(self, index: str) -> None:
        """There is no service, so there is nothing to create."""

    def begin(self, rows: pd.DataFrame) -> None:
        self.answers = {i: {a["attempt"]: a for a in json.loads(recorded)}
                        for i, recorded in zip(rows["_id"], rows["answers"], strict=True) if isinstance(recorded, str)}
        self.attempts = {}

    def bulk(self, body: str) -> dict:
        items = []
        for action in body.split("\n")[:-1:2]:
            i = json.loads(action)["index"]["_id"]
            self.attempts[i] = self.attempts.get(i, 0) + 1
            answer = self.answers.get(i, {}).get(self.attempts[i])
            items.append(answer and {"index": answer})
        return {"items": items}


def replay_delivery(documents: DataFrame, responses: DataFrame, index: str, folder: str,
                    service: Callable[[], RecordedService] = RecordedService, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Deliver ``documents`` (of :func:`docfill.sinks.bulk.to_documents`) against
    recorded ``responses`` and return what became of each: ``_id``, ``outcome``,
    ``attempts``, ``status`` and ``error``.

    ``responses`` has a row per answer: ``response_id``, ``_index``, ``_id``,
    ``attempt``, ``status`` and ``error``; of several answers to one attempt the
    lowest ``response_id`` counts. A document is sent again for as long as its
    failures are transient and answers are recorded. The result is written to
    ``folder/outcomes``, and the documents that did not arrive to
    ``folder/undelivered`` as JSON; neither may exist.
    """
    answers = (responses.where((F.col("_index") == index) & (F.col("attempt") >= 1))
               .groupBy("_id", "attempt").agg(F.min_by(F.struct("status", "error"), "response_id").alias("answer"))
               .groupBy("_id").agg(F.to_json(F.collect_list(F.struct("attempt", "answer.*"))).alias("answers")))
    requests = with_batches(documents.join(answers, "_id", "left"), batch_size)
    (deliver_all(requests, service, retries=None, backoff=0, indices=[index])
     .write.mode("errorifexists").parquet(f"{folder}/outcomes"))
    outcomes = documents.sparkSession.read.parquet(f"{folder}/outcomes").drop("batch")
    outcomes.where("outcome != 'delivered'").write.mode("errorifexists").json(f"{folder}/undelivered")
    return outcomes
