"""Forms in which credentials are written. All credentials here are made up for the tests."""

import time

import pyarrow as pa
import pytest

from quarry.llm import secrets

VALUE = "Zx81kqPw93mm"


@pytest.mark.parametrize("text", [
    f"Authorization: Bearer {VALUE}", f"curl -H 'x' authorization: Basic {VALUE}/a9", f"DB_PASS={VALUE}", f"postgres://user:{VALUE}@host/db",
    f'url = "postgres://user:{VALUE}@host/db"', f"<pwd>{VALUE}</pwd>", f'<db_pwd kind="x">{VALUE}</db_pwd>',
    f'db_pwd["prod"] = "{VALUE}"', f"db_pwd = {VALUE}/a+b"])
def test_value_is_found_and_masked(text):
    assert len(secrets._possible(pa.array([text]))) == 1
    assert any(VALUE in text[a:b] for _, a, b in secrets.find_spans(text))
    assert VALUE not in secrets.mask(text)


@pytest.mark.parametrize("text", [
    "First pass: nothing special", "Authorization: required", "see http://host:8080/a@b", "<p>something</p>", 'names["prod"] = "somebody1"',
    "postgres://user:${PASSWORD}@host"])
def test_plain_text_stays(text):
    assert secrets.mask(text) == text


@pytest.mark.parametrize("text", ["<a" * 100_000, "<" + "a" * 200_000, "://a:" * 40_000, "://" + "a" * 200_000, "x = a/" * 30_000])
def test_long_texts_take_time_by_their_length(text):
    begun = time.process_time()
    secrets.find_spans(text)
    assert time.process_time() - begun < 5
