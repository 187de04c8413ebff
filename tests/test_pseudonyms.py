"""The export holds no id or nickname, and its figures stay. All texts are made up for the tests."""

import json

import pytest
from arenalog.plans.pseudonyms import rewriter


def test_payloads_are_rewritten_at_any_depth():
    rewrite = rewriter(b"key")
    payload = {"account_id": "p1", "nickname": "n", "x": 1.5, "more": [{"victim_account_id": "p1", "attacker_nickname": "n"}],
               "attacker_account_id": None, "text": "pé", "big": 12345678901234567890}
    found = json.loads(rewrite(json.dumps(payload)))
    assert found["account_id"] == found["more"][0]["victim_account_id"] != "p1"
    assert found == {**payload, "account_id": found["account_id"], "nickname": None,
                     "more": [{"victim_account_id": found["account_id"], "attacker_nickname": None}]}
    assert rewriter(b"other")('{"account_id": "p1"}') != rewrite('{"account_id": "p1"}') != rewrite('{"account_id": "P1"}')
    assert json.loads(rewrite('{"\\u0061ccount_id": "p1"}')) == {"account_id": found["account_id"]}


@pytest.mark.parametrize("payload", [None, "", "p1", '"p1"', '["p1"]', '{"account_id": "p1"', '{"a": NaN}', '{} {"account_id": "p1"}'])
def test_other_payloads_become_null(payload):
    assert rewriter(b"key")(payload) is None
