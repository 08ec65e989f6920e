"""Documents, verdicts, rule reports and written outputs against plain Python, over whole feeds."""

import glob
import json
from collections import Counter

import pytest

from tests import documents as model
from tidemark.plans import export
from tidemark.spec import MEMBERSHIP, PROFILE


class Case:
    """One feed, built once for all reports, with its documents as plain Python makes them."""

    def __init__(self, spark, folder, out):
        self.spark, self.folder, self.out = spark, folder, out
        self.shared = export.Export(spark, folder)
        rows = lambda spec: [r.asDict(recursive=True) for r in self.shared.feed.current(spec.name).collect()]
        self.profiles, self.memberships = rows(PROFILE), rows(MEMBERSHIP)
        self.documents = model.documents(self.profiles, self.memberships)
        self.violations = {k: model.violations(d) for k, d in self.documents.items()}

    def rows(self, report):
        return [r.asDict(recursive=True) for r in getattr(export, report)(self.spark, self.folder).collect()]

    def keyed(self, report):
        rows = self.rows(report)
        out = {(r["source_type"], r["source_id"]): r for r in rows}
        assert len(out) == len(rows)
        return out

    def written(self, purpose, kind):
        """The lines of the only output of a kind that a report wrote, and its time stamp."""
        found = glob.glob(f"{self.out}/{purpose}/{kind}-*")
        assert len(found) == 1
        lines = [json.loads(x) for part in glob.glob(f"{found[0]}/part-*.json") for x in open(part, encoding="utf-8")]
        return lines, found[0].rpartition("-")[2]


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def case(request, spark, tmp_path_factory):
    made = Case(spark, request.getfixturevalue(request.param), tmp_path_factory.mktemp("export"))
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(export, "Export", lambda *_: made.shared)
        patch.setattr(export, "Feed", lambda *_: made.shared.feed)
        yield made


@pytest.fixture
def outputs(case, monkeypatch, request):
    """Sends a test's written outputs to a folder of its own."""
    monkeypatch.setattr(case, "out", case.out / request.node.originalname)
    monkeypatch.setattr(export, "scratch_dir", lambda _, purpose: str(case.out / purpose))
    return case


def by_text(rows):
    return sorted(rows, key=lambda r: json.dumps(r, sort_keys=True))


def test_documents_hold_current_memberships(case):
    assert case.keyed("customer_documents") == case.documents
    held = model.nested(case.memberships)
    assert {k: r["memberships"] for k, r in case.keyed("nested_memberships").items()} == held
    orphans = Counter((m["source_type"], m["source_id"], m["batch_id"], m["batch_offset"]) for k, v in held.items() if k not in case.documents
                      for m in case.memberships if (m["source_type"], m["source_id"]) == k)
    assert Counter((r["source_type"], r["source_id"], r["batch_id"], r["batch_offset"]) for r in case.rows("orphan_memberships")) == orphans


def test_verdicts(case):
    got = case.keyed("document_verdicts")
    assert {k: r["violations"] for k, r in got.items()} == case.violations
    assert all(r["valid"] == (not r["violations"]) for r in got.values())
    share = {r["source_type"]: (r["documents"], r["valid_documents"], r["pass_rate"]) for r in case.rows("contract_pass_rate_by_source")}
    all_of, valid = Counter(k[0] for k in case.documents), Counter(k[0] for k, v in case.violations.items() if not v)
    assert share == {s: (n, valid[s], valid[s] / n) for s, n in all_of.items()}


def test_rule_reports(case):
    found = [(k, *v) for k, d in case.documents.items() for v in model.broken(d)]
    summary = [(rule, "".join(c for c in path if c not in "[]0123456789"), k) for k, rule, path, *_ in found]
    for rule in ("rule_required_typed", "rule_non_blank", "rule_enum_values", "rule_kana_names", "rule_country_code", "rule_email_syntax"):
        what = "problem" if rule == "rule_required_typed" else "value"
        got = Counter((r["source_type"], r["source_id"], r["path"], r[what]) for r in case.rows(rule))
        assert got == Counter((*k, path, value) for k, name, path, value, _ in found if name == rule), rule
    elements = {}
    for k, rule, _, _, element in found:
        if element:
            elements.setdefault((*k, element), set()).add(rule)
    assert {(r["source_type"], r["source_id"], r["element"]): r["rules"] for r in case.rows("rule_nested_elements")} == {
        k: sorted(v) for k, v in elements.items()}
    lacking = {k for k, d in case.documents.items() if model.lacks_membership(d)}
    assert set(case.keyed("rule_member_has_membership")) == lacking
    repeated = {(*k, e): n for k, d in case.documents.items() for e, n in model.repeated_emails(d).items()}
    assert {(r["source_type"], r["source_id"], r["email"]): r["occurrences"] for r in case.rows("rule_unique_emails")} == repeated
    summary += [("rule_member_has_membership", "", k) for k in lacking] + [("rule_unique_emails", "", k[:2]) for k in repeated]
    assert {(r["rule"], r["field"]): (r["violations"], r["documents"]) for r in case.rows("violation_summary")} == {
        (rule, field): (n, len({k for a, b, k in summary if (a, b) == (rule, field)})) for (rule, field), n in Counter(s[:2] for s in summary).items()}


def test_every_document_lands_in_one_output(outputs):
    case = outputs
    got = case.keyed("prepare_sync_export")
    sync = {k: model.as_json(model.sync_record(d)) for k, d in case.documents.items() if not case.violations[k]}
    assert {k: json.loads(r["document"]) for k, r in got.items()} == {k: model.as_json(d) for k, d in case.documents.items()}
    assert {k: json.loads(r["sync_record"]) for k, r in got.items() if r["sync_record"]} == sync
    assert all(all(rule in r["details"] for rule in case.violations[k]) if case.violations[k] else r["details"] == "success" for k, r in got.items())
    passed, when = case.written("export", "sync")
    assert by_text(passed) == by_text(sync.values())
    failed, same = case.written("export", "verification")
    assert same == when and len(when) == 14
    assert by_text(failed) == by_text({"payload": model.as_json(case.documents[k]), "valid": False, "details": r["details"]} for k, r in got.items() if case.violations[k])


def test_sync_and_verification_records(outputs):
    case = outputs
    want = {k: model.sync_record(d) for k, d in case.documents.items() if not case.violations[k]}
    assert case.keyed("sync_records") == want
    assert by_text(case.written("export", "sync")[0]) == by_text(model.as_json(r) for r in want.values())


def test_failing_documents_keep_their_values(outputs):
    failed = outputs.keyed("verification_records")
    assert {k: {c: v for c, v in r.items() if c not in ("valid", "details")} for k, r in failed.items()} == {
        k: d for k, d in outputs.documents.items() if outputs.violations[k]}
    assert not any(r["valid"] for r in failed.values())
    assert len(outputs.written("export", "verification")[0]) == len(failed)


def test_only_changed_documents(outputs):
    case = outputs
    changed = {(r["source_type"], r["source_id"]) for r in case.profiles + case.memberships if r["delta"]} & set(case.documents)
    got = case.keyed("changed_documents_export")
    assert {k: (r["valid"], json.loads(r["document"])) for k, r in got.items()} == {
        k: (not case.violations[k], model.as_json(case.documents[k])) for k in changed}
    written = {kind: len(case.written("changed-export", kind)[0]) for kind in ("sync", "verification")}
    assert written == {"sync": sum(not case.violations[k] for k in changed), "verification": sum(bool(case.violations[k]) for k in changed)}
