"""Bronze without personal data: account ids become pseudonyms, nicknames go.

Payloads are rewritten as JSON, at any depth and whatever their event type, because producers
add fields that no schema declares. Spark has no function that rewrites a field wherever it
occurs, so texts go to Python in Arrow batches.
"""

from __future__ import annotations

import hashlib
import hmac
import json
import secrets
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from arenalog import schemas as S

NICKNAME_FIELDS = ("nickname", "attacker_nickname", "victim_nickname")


def no_number(text: str) -> None:
    raise ValueError(f"{text} is no JSON number")


def rewriter(secret: bytes) -> Callable[[str | None], str | None]:
    """A function that rewrites one payload; null if it isn't a JSON object."""
    @lru_cache(maxsize=100_000)
    def pseudonym(account: str) -> str:
        return hmac.new(secret, account.encode("utf-8", "surrogatepass"), hashlib.sha256).hexdigest()[:32]

    def renamed(fields: dict) -> dict:
        """Inner objects come first, so a value may already hold pseudonyms."""
        for name in fields.keys() & set(S.ACCOUNT_ID_FIELDS):
            if fields[name] is not None:
                value = fields[name]
                fields[name] = pseudonym(value if isinstance(value, str) else json.dumps(value))
        fields.update(dict.fromkeys(fields.keys() & set(NICKNAME_FIELDS)))
        return fields

    def rewrite(payload: str | None) -> str | None:
        try:
            value = json.loads(payload or "", object_hook=renamed, parse_constant=no_number)
            return json.dumps(value, allow_nan=False) if isinstance(value, dict) else None
        except (ValueError, RecursionError):
            return None

    return rewrite


def pseudonymized_events(bronze: DataFrame, secret: str | None = None) -> DataFrame:
    """Every row of ``bronze`` with its payload rewritten; the other columns stay.

    A pseudonym is a keyed hash (HMAC-SHA-256, 128 bits) of the id: the same for equal ids and
    secrets, and not to be found from an id without the secret. Without ``secret``, a random one is
    drawn and forgotten, so nobody can ever link the export to accounts. Payloads that are null or
    no JSON object, or hold numbers beyond double precision's range, become null.
    """
    key = (secret or secrets.token_hex()).encode()

    def export(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rewrite = rewriter(key)
        at = S.BRONZE_COLUMNS.index("payload")
        for batch in batches:
            payloads = pa.array(map(rewrite, batch.column(at).to_pylist()), pa.string())
            yield batch.set_column(at, "payload", payloads)

    return bronze.select(*S.BRONZE_COLUMNS).mapInArrow(export, S.BRONZE)
