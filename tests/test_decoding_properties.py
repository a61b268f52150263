"""Decoding agrees with the text the feed was written from, for generated field values.

Bodies are written both as Python-literal dicts (single quotes, Python escapes) and as JSON.
JSON always decodes. A Python-literal body decodes unless Python had to write a character
as \\xNN or \\UNNNNNNNN, which are not JSON escapes; then every field is NULL."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cinelake.operators import messages
from cinelake.schemas import CRITIC_FIELDS, CRITIC_MESSAGES

T0 = datetime(2026, 11, 2, tzinfo=timezone.utc)
TEXT_FIELDS = [name for name in CRITIC_FIELDS if name != "review_score"]

values = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=10)
records = st.fixed_dictionaries({name: values for name in CRITIC_FIELDS})


def needs_non_json_escape(text: str) -> bool:
    """Whether Python's repr writes some character of ``text`` as \\xNN or \\UNNNNNNNN."""
    return any(
        not c.isprintable() and c not in "\n\r\t" and (ord(c) < 0x100 or ord(c) > 0xFFFF) for c in text
    )


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.tuples(records, st.sampled_from(["python", "json", "json-ascii"])), min_size=1, max_size=25))
def test_generated_bodies_decode_to_their_fields(spark, batch):
    rows = []
    for i, (record, form) in enumerate(batch):
        if form == "python":
            body = str(record)
        else:
            body = json.dumps(record, ensure_ascii=(form == "json-ascii"))
        rows.append((None, body.encode("utf-8"), "t", 0, i, T0, 0))
    decoded = messages.decode_messages(spark.createDataFrame(rows, CRITIC_MESSAGES)).collect()
    assert len(decoded) == len(batch)
    for row, (record, form) in zip(decoded, batch):
        broken = form == "python" and any(needs_non_json_escape(v) for v in record.values())
        for name in TEXT_FIELDS:
            assert row[name] == (None if broken else record[name]), (form, record, name)
