"""Private keys as files of other formats hold them; all keys are made up for the test."""

from __future__ import annotations

import base64
import json
import textwrap

import pytest

from sentivol.llm.secrets import find_secrets


def _der(tag: int, content: bytes) -> bytes:
    size = bytes([len(content)]) if len(content) < 128 else b"\x82" + len(content).to_bytes(2, "big")
    return bytes([tag]) + size + content


def _field(content: bytes) -> bytes:
    return len(content).to_bytes(4, "big") + content


RSA = _der(0x30, _der(2, b"\0") + b"".join(_der(2, bytes([1 + i]) * 21) for i in range(8)))
SSH = b"openssh-key-v1\0" + _field(b"none") * 2 + _field(b"") + b"\0\0\0\1" + _field(b"p" * 51) + _field(b"s" * 140)


@pytest.mark.parametrize("kind, key, name", [(3, RSA, "RSA"), (4, SSH, "OPENSSH")])
def test_keys_in_other_formats(kind, key, name):
    lines = textwrap.wrap(base64.b64encode(key).decode(), 64)
    pem = "\n".join([f"-----BEGIN {name} PRIVATE KEY-----", *lines, f"-----END {name} PRIVATE KEY-----", ""])
    for text in (pem, json.dumps({"k": pem}), json.dumps(json.dumps({"k": pem})), textwrap.indent(pem, "    "), pem.replace("\n", " "),
                 pem.replace("\n", "\r\n"), " ".join(lines) + " and more words"):
        (start, found, end), = find_secrets(text)
        assert found == kind and text[start:].startswith(lines[0]) and text[:end].endswith(lines[-1])
    whole = base64.b64encode(pem.encode()).decode()
    certificate = "-----BEGIN CERTIFICATE-----\nMIIB\n-----END CERTIFICATE-----\n"
    bundle = base64.b64encode((certificate + pem).encode()).decode()
    for encoded in (whole, bundle, "\n  ".join(textwrap.wrap(whole, 76))):
        text = f"client-key-data: {encoded}\nuser: x"
        assert find_secrets(text) == [(17, kind, 17 + len(encoded))]
    assert find_secrets(base64.b64encode(certificate.encode()).decode()) == []
