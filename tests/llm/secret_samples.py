"""Randomly generated fake credentials in formats held out from the synthetic training texts."""

import base64
import string
import textwrap
from random import Random

ALPHANUMERIC = string.ascii_letters + string.digits
URL_SAFE = ALPHANUMERIC + "_-"
HEX = "0123456789abcdef"

# Each format is a sequence of literal strings and random segments, specified as (alphabet, length).
KEY_FORMATS = {
    "AIza": ("AIza", (URL_SAFE, 35)),
    "glpat": ("glpat-", (URL_SAFE, 20)),
    "hf": ("hf_", (string.ascii_letters, 34)),
    "npm": ("npm_", (ALPHANUMERIC, 36)),
    "dotted": ("SG.", (URL_SAFE, 22), ".", (URL_SAFE, 43)),
    "three parts": ((ALPHANUMERIC, 24), ".", (URL_SAFE, 6), ".", (URL_SAFE, 27)),
    "prefixed hex": ("shpat_", (HEX, 32)),
    "two words": ("github_pat_", (ALPHANUMERIC, 22), "_", (ALPHANUMERIC, 59)),
    "bare base64": ((ALPHANUMERIC + "+/", 40),),
    "long": ("ya29.", (URL_SAFE, 140)),
}
SENTENCES = (
    "We pasted {} into the chat.",
    "Use {} for the staging server",
    "It still accepts {}.",
    "x\n{}\ny",
)


def key(format_name: str, rng: Random) -> str:
    parts = (
        part if isinstance(part, str) else rng.choices(part[0], k=part[1])
        for part in KEY_FORMATS[format_name]
    )
    return "".join(map("".join, parts))


def generate_jwt(rng: Random) -> str:
    parts = (
        b'{"alg":"HS256","typ":"JWT"}',
        b'{"sub":"%d","name":"Jo"}' % rng.getrandbits(40),
        rng.randbytes(32),
    )
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def generate_pem_block(label: str, rng: Random) -> str:
    body = textwrap.fill(
        base64.b64encode(rng.randbytes(rng.randint(100, 2400))).decode(), 64
    )
    return f"-----BEGIN {label}-----\n{body}\n-----END {label}-----"
