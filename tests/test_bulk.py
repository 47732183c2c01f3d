"""Bulk request files and delivery through an in-process fake transport."""

import json

import pytest

from docfill.operators import with_batches
from docfill.sinks import RecordedService, bulk_lines, deliver, replay_delivery, to_documents, write_bulk_files


class FakeTransport:
    """Records each request's size in ``log`` (a file, since executors run in
    other processes); refuses ids listed in ``refuse`` and answers 429 for ids
    in ``flaky`` until they have been tried ``flaky_tries`` times."""

    def __init__(self, log, refuse=(), flaky=(), flaky_tries=1):
        self.log = str(log)
        self.refuse, self.flaky, self.flaky_tries = set(refuse), set(flaky), flaky_tries
        self.tries = {}

    def _record(self, entry):
        with open(self.log, "a") as fh:
            fh.write(json.dumps(entry) + "\n")

    def ensure_index(self, index):
        self._record({"created": index})

    def bulk(self, body):
        lines = body.rstrip("\n").split("\n")
        assert body.endswith("\n") and len(lines) % 2 == 0
        items = []
        for action, source in zip(lines[::2], lines[1::2]):
            doc_id = json.loads(action)["index"]["_id"]
            json.loads(source)
            self.tries[doc_id] = self.tries.get(doc_id, 0) + 1
            if doc_id in self.refuse:
                items.append({"index": {"_id": doc_id, "status": 400, "error": {"type": "mapper_parsing"}}})
            elif doc_id in self.flaky and self.tries[doc_id] <= self.flaky_tries:
                items.append({"index": {"_id": doc_id, "status": 429}})
            else:
                items.append({"index": {"_id": doc_id, "status": 201}})
        self._record({"sent": len(items)})
        return {"errors": any(i["index"]["status"] >= 300 for i in items), "items": items}


def recorded(log):
    entries = [json.loads(line) for line in open(log)] if log.exists() else []
    return ([e["sent"] for e in entries if "sent" in e], [e["created"] for e in entries if "created" in e])


def requests_of(spark, n, size):
    df = spark.range(0, n).selectExpr(
        "'invoice' AS _index", "CAST(id AS STRING) AS _id", "to_json(named_struct('n', id)) AS _source")
    return with_batches(df, size)


@pytest.mark.parametrize("n", [0, 5, 6])
def test_deliver_sends_full_batches_and_skips_empty_ones(spark, tmp_path, n):
    log = tmp_path / "log"
    refused = deliver(requests_of(spark, n, 5), lambda: FakeTransport(log), backoff=0).collect()
    sent, _ = recorded(log)
    assert refused == []
    assert sum(sent) == n
    assert all(0 < s <= 5 for s in sent)


def test_deliver_reports_refused_and_retries_transient(spark, tmp_path):
    log = tmp_path / "log"
    refused = deliver(requests_of(spark, 12, 5),
                      lambda: FakeTransport(log, refuse={"3"}, flaky={"7", "8"}), backoff=0).collect()
    sent, created = recorded(log)
    assert [(r["_id"], r["status"]) for r in refused] == [("3", 400)]
    assert created == ["invoice"]
    assert sum(sent) == 12 + 2


def test_deliver_gives_up_after_retries(spark, tmp_path):
    refused = deliver(requests_of(spark, 3, 5),
                      lambda: FakeTransport(tmp_path / "log", flaky={"1"}, flaky_tries=99),
                      retries=2, backoff=0).collect()
    assert [(r["_id"], r["status"]) for r in refused] == [("1", 429)]


class LoggedService(RecordedService):
    def __init__(self, log):
        super().__init__()
        self.log = str(log)

    def ensure_index(self, index):
        with open(self.log, "a") as fh:
            fh.write(json.dumps({"created": index}) + "\n")

    def bulk(self, body):
        with open(self.log, "a") as fh:
            fh.write(json.dumps({"sent": body.count("\n") // 2}) + "\n")
        return super().bulk(body)


def test_replayed_answers_pass_through_the_delivery(spark, tmp_path):
    documents = to_documents(spark.range(40).selectExpr("concat('é', id) AS doc_id", "id AS n"), "ix")
    answers = [(i, "ix", f"é{i}", 1, 201, None) for i in range(4, 40)]
    answers += [(100, "ix", "é0", 1, 503, "busy"), (101, "ix", "é0", 2, 200, None), (102, "ix", "é0", 3, 400, "never asked"),
                (103, "ix", "é1", 1, 429, "busy"), (104, "ix", "é1", 3, 200, None),
                (106, "ix", "é2", 1, 200, None), (105, "ix", "é2", 1, None, "odd"), (107, "other", "é3", 1, 200, None)]
    responses = spark.createDataFrame(
        answers, "response_id long, _index string, _id string, attempt int, status int, error string")
    log = tmp_path / "log"
    found = replay_delivery(documents, responses, "ix", str(tmp_path / "run"), lambda: LoggedService(log), batch_size=7)
    rows = {r["_id"]: (r.outcome, r.attempts, r.status, r.error) for r in found.collect()}
    assert {rows.pop(f"é{i}") for i in range(4, 40)} == {("delivered", 1, 201, None)}
    assert rows == {"é0": ("delivered", 2, 200, None), "é1": ("failed", 1, 429, "busy"), "é2": ("refused", 1, None, "odd"),
                    "é3": ("failed", 0, None, None)}
    sent, created = recorded(log)
    assert created == ["ix"] and all(0 < n <= 7 for n in sent) and sum(sent) == 42
    undelivered = spark.read.json(str(tmp_path / "run" / "undelivered")).collect()
    assert {r["_id"] for r in undelivered} == {"é1", "é2", "é3"}


def test_bulk_files_round_trip(spark, tmp_path):
    requests = requests_of(spark, 23, 10)
    write_bulk_files(requests, str(tmp_path / "bulk"))
    back = spark.read.text(str(tmp_path / "bulk")).collect()
    lines = [r["value"] for r in back]
    assert len(lines) == 46
    ids = sorted(int(json.loads(a)["index"]["_id"]) for a in lines if a.startswith('{"index"'))
    assert ids == list(range(23))
    assert bulk_lines(requests).count() == 23


def test_to_documents_and_bulk_write(spark, tmp_path):
    from docfill.sinks.bulk import bulk_write
    df = spark.createDataFrame([(1, "b", None), (2, "a", 3)], "doc_id BIGINT, z STRING, a INT")
    docs = {r["_id"]: r["_source"] for r in to_documents(df, "ix").collect()}
    assert docs == {"1": '{"z":"b"}', "2": '{"a":3,"z":"a"}'}
    log = tmp_path / "log"
    refused = bulk_write(to_documents(df, "ix"), lambda: FakeTransport(log, refuse={"2"}),
                         batch_size=1, backoff=0).collect()
    assert [r["_id"] for r in refused] == ["2"]
    assert recorded(log)[0] == [1, 1]


def test_http_transport_treats_network_errors_as_transient():
    from docfill.sinks.bulk import HttpTransport
    # port 9 on localhost has no listener here, so the connection is refused
    transport = HttpTransport(["127.0.0.1:9"], timeout=2)
    assert transport.bulk('{"index":{"_index":"i","_id":"1"}}\n{}\n') == {"errors": True, "status": 503}
