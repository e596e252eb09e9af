"""Long and broken texts, made up for the test: results stay right, and the time doesn't grow with the square of the length."""

from __future__ import annotations

import base64

import pytest

from sentivol.llm.licences import LEAST_DICE, TEMPLATES, LicenceMatcher
from sentivol.llm.main_text import main_text
from sentivol.llm.secrets import find_secrets

#: Not a real key: a version and five numbers with the lengths of a DER private key.
KEY = b"\x30\x23\x02\x01\x00" + b"\x02\x04\x11\x22\x33\x44" * 5 + b"\x02\x00"
ENCODED_KEY = base64.b64encode(KEY).decode()


@pytest.mark.parametrize("line", [b"-----BEGIN RSA PRIVATE KEY-----\nabcdefghijklm", b"openssh-key-v1\0" + b"\xff" * 33,
                                  b"\x30\x83\x07\x00\x00\x02\x01\x00" + b"\x02\x01\x07" * 13 + b"\0"])
def test_key_after_many_unfinished_ones(line):
    lines = (base64.b64encode(line).decode() + "\n") * 20_000
    assert find_secrets(lines) == []
    text = lines + "key: " + ENCODED_KEY + " end"
    assert find_secrets(text) == [(len(lines) + 5, 3, len(text) - 4)]


def test_key_file_within_a_run_of_unfinished_ones():
    whole = b"-----BEGIN PRIVATE KEY-----\n" + base64.b64encode(KEY) + b"\n-----END PRIVATE KEY-----\n"
    unfinished = base64.b64encode(b"-----BEGIN CERTIFICATE-----\nabcde").decode() + "\n"
    text = "x:\n" + unfinished * 3 + base64.b64encode(whole).decode()
    (start, kind, end), = find_secrets(text)
    assert kind == 3 and start <= 3 + 3 * len(unfinished) and end == len(text)


def test_ssh_key_cut_off_after_its_first_bytes():
    assert find_secrets(base64.b64encode(b"openssh-key-v1\0\0\0\0").decode()) == []


def test_token_starts_without_an_end():
    part = lambda text: base64.urlsafe_b64encode(text).decode().rstrip("=")
    token = part(b'{"alg":"HS256"}') + "." + part(b'{"sub":"made up"}') + ".c2lnbmF0dXJl"
    broken = "eyJ" * 300_000 + " "
    assert find_secrets(broken + token) == [(len(broken), 5, len(broken) + len(token))]


def test_licence_repeated_for_every_part():
    matcher = LicenceMatcher(TEMPLATES, LEAST_DICE)
    for template in TEMPLATES["MIT"]:
        parts = [f"Part {n} of the made up product\n\n{template}\n\n" for n in range(400)]
        found = matcher.find("".join(parts))
        assert [licence for _, _, licence, _ in found] == ["MIT"] * 400


def test_page_with_many_unclosed_tags():
    story = "This is the story of a town that was built on the side of a hill, and of the people who have lived there since then."
    page = "<div class='ad'>Buy</i>" * 50_000 + "</div>" * 50_000 + f"<p>{story}</p>" + "<p><span>" * 50_000
    assert main_text(page) == story
