"""Detect confirmed and candidate PII spans in text, and extract features for classifying the candidates.

Every pattern runs in time linear in the text length, even on long runs of letters or digits.
"""

import math
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

import regex

PII_KINDS = ("email", "ip", "card", "phone", "national_id", "bank_account", "secret")


class Span(NamedTuple):
    """A range of code points with an exclusive end."""

    kind: str
    start: int
    end: int


def _extract_digits(value: str) -> list[int]:
    return [int(character) for character in value if "0" <= character <= "9"]


def luhn_remainder(value: str) -> int:
    """Return the Luhn sum of the digits in ``value`` modulo 10, which is 0 for a valid card number."""
    digits = _extract_digits(value)[::-1]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


def iban_remainder(value: str) -> int:
    """Return the ISO 13616 mod-97 checksum, which is 1 for a valid IBAN."""
    compact = value.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _is_ip(value: str) -> bool:
    if ":" in value:
        return value.count("::") == 1 or value.count(":") == 7
    return all(
        regex.fullmatch("0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})", octet)
        for octet in value.split(".")
    )


_KEY_PREFIX = r"gh[opsu]_|sk[-_]|xox[abp]-|eyJ"
_BLOCK_START, _BLOCK_END = (
    f"-----{marker} [A-Z0-9 ]{{1,40}}-----" for marker in ("BEGIN", "END")
)
_PRIVATE_KEY_HEADER = regex.compile("-----BEGIN [A-Z0-9 ]{0,20}PRIVATE")
_KNOWN_KEY = regex.compile(
    rf"A[KS]IA[A-Z0-9]{{16}}$|{_KEY_PREFIX}|{_PRIVATE_KEY_HEADER.pattern}"
)
# Maximum number of characters to search backwards for the enclosing PEM header.
_MAX_BLOCK_CHARS = 8000

# Checksum or range validation for each PII kind, applied to values that already match its pattern.
_VALIDATORS: dict[str, Callable[[str], bool]] = {
    "email": lambda value: True,
    "ip": _is_ip,
    "card": lambda value: 14 <= len(_extract_digits(value)) <= 19
    and luhn_remainder(value) == 0,
    "phone": lambda value: 10 <= len(_extract_digits(value)) <= 15,
    "national_id": lambda value: not regex.match(r"000|666|9|....00|.*0000", value),
    "bank_account": lambda value: iban_remainder(value) == 1,
    "secret": lambda value: bool(_KNOWN_KEY.match(value)),
}

# Matches that pass validation are PII regardless of context.
_CERTAIN_PATTERNS = {
    "email": regex.compile(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": regex.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
    "card": regex.compile(r"[0-9](?:[ -]?[0-9]++)++"),
    "phone": regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_AT = r"(?: ?[\[({<](?i:at)[\])}>] ?| AT | ?@ ?)"
_DOT = r"(?: ?[\[({<](?i:dot)[\])}>] ?| (?i:dot) |\.)"
_DIGITS = tuple("0123456789")
_PROSE_CUES = tuple(
    case(f"{cue} ")
    for cue in ("password", "bearer")
    for case in (str.lower, str.title, str.upper)
)

# High-recall generators as (kind, triggers, pattern). Every match contains a trigger substring, and group 1
# captures the candidate. A group inside a lookahead yields a candidate at every possible start offset.
_CANDIDATE_GENERATORS = [
    (kind, triggers, regex.compile(pattern))
    for kind, triggers, pattern in (
        (
            "email",
            (*"@])}>", " AT "),
            rf"(?<![\w.%+-])([\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++)++)",
        ),
        (
            "email",
            (" dot ",),
            r"(?<![\w.%+-])([\w.%+-]++ at [\w-]++(?: dot [\w-]++)++)",
        ),
        (
            "ip",
            (":",),
            r"(?<![\w:])([0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7})(?![\w:])",
        ),
        ("card", _DIGITS, r"(?<!\w)([0-9]{13,19})(?!\w)"),
        (
            "card",
            _DIGITS,
            r"(?<!\w)(?=([0-9]{4}([ .-])(?:[0-9]{4}\2[0-9]{4}\2[0-9]{4}|[0-9]{6}\2[0-9]{5}))(?!\w))",
        ),
        (
            "phone",
            _DIGITS,
            r"(?<![\w.+-])((?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})(?!\w)",
        ),
        (
            "phone",
            _DIGITS,
            r"(?<![\w.+/-])((?:\+[0-9]{1,3}[ .-]?)?[0-9]{2,12}(?:[ ./-][0-9]{2,8}){0,4})(?!\w)",
        ),
        (
            "phone",
            ("(",),
            r"(\([0-9]{2,5}\) ?[0-9]{2,8}(?:[ .-][0-9]{2,8}){0,3})(?!\w)",
        ),
        (
            "national_id",
            _DIGITS,
            r"(?<![\w-])([0-9]{3}([ -])[0-9]{2}\2[0-9]{4})(?![\w-])",
        ),
        (
            "bank_account",
            _DIGITS,
            r"(?<!\w)([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?!\w)",
        ),
        (
            "secret",
            ("=", ":"),
            r"""[=:](?<=\w["']? ?.) ?["']?(?!//|[\w+]{1,20}://)([^\s"',;]{5,}[^\s"',;.])""",
        ),
        ("secret", ("=",), r"""=(?<=[?&]\w{1,40}=)([^\s"'&]{5,}[^\s"'&,;.])"""),
        (
            "secret",
            _PROSE_CUES,
            rf"""(?:{'|'.join(_PROSE_CUES)})(?:is:? |was )?["']?([^\s"']{{5,}}[^\s"',;.])""",
        ),
        ("secret", ("://",), r"://[^\s:/@]*+:([^\s/]+)@"),
        (
            "secret",
            ("-----BEGIN",),
            rf"({_BLOCK_START}(?:[^-]++|-(?!----))*+{_BLOCK_END})",
        ),
        (
            "secret",
            ("-----BEGIN",),
            rf"({_BLOCK_START}(?:(?:\s|\\[nr])++[A-Za-z0-9+/=]{{16,}}+)++)",
        ),
    )
]
# Match long tokens with a key prefix, a digit or three uppercase letters, and dot-separated tokens with at
# least one long segment. These matches have no common substring to use as a trigger.
_LONG_TOKENS = (
    regex.compile(
        rf"(?<![\w/+-])(?=[A-Za-z0-9_/+-]{{20}})(?={_KEY_PREFIX}|[A-Za-z_/+-]*+[0-9]|(?:[a-z_/+-]*+[A-Z]){{3}})"
        r"[A-Za-z0-9_/+-]++(?:=++(?![\w\"']))?"
    ),
    regex.compile(
        r"(?a)(?<![\w.-])(?=(?:[\w-]{1,19}+\.)*+[\w-]{20})[\w-]++(?:\.[\w-]++)++"
    ),
)
_IS_TOKEN_BYTE = bytes(
    bool(regex.match(r"[A-Za-z0-9_/+-]", chr(byte))) for byte in range(256)
)
_MIN_LENGTHS = dict.fromkeys(PII_KINDS, 6) | {"secret": 1}
_MIN_IBAN_CHARS = 15

# Cues are context keywords that indicate either a PII kind or a non-PII number or code.
PASSWORD_CUES = (
    "password",
    "passwd",
    "pwd",
    "pass",
    "passphrase",
    "passwort",
    "contraseña",
)
CUES = {
    "email": ("email", "mail", "contact", "write", "courriel", "correo"),
    "ip": ("ip", "ipv6", "address", "host", "client", "server"),
    "card": (
        "card",
        "visa",
        "mastercard",
        "amex",
        "credit",
        "debit",
        "karte",
        "carte",
        "tarjeta",
    ),
    "phone": (
        *(
            "phone",
            "tel",
            "telephone",
            "call",
            "ring",
            "dial",
            "reach",
            "mobile",
            "cell",
            "fax",
            "hotline",
        ),
        *("telefon", "téléphone", "teléfono"),
    ),
    "national_id": ("ssn", "social", "security", "taxpayer"),
    "bank_account": (
        "iban",
        "account",
        "bank",
        "transfer",
        "konto",
        "compte",
        "cuenta",
    ),
    "secret": (
        *PASSWORD_CUES,
        "secret",
        "token",
        "key",
        "apikey",
        "bearer",
        "auth",
        "authorization",
        "credential",
    ),
}
NON_PII_CUES = (
    *(
        "order",
        "invoice",
        "tracking",
        "serial",
        "part",
        "item",
        "sku",
        "isbn",
        "doi",
        "ref",
        "ticket",
        "id",
    ),
    *(
        "version",
        "build",
        "commit",
        "hash",
        "checksum",
        "md5",
        "sha1",
        "sha256",
        "uuid",
        "url",
        "path",
    ),
    *("sha512", "digest", "integrity", "etag", "base64", "file"),
    *(
        "date",
        "time",
        "timestamp",
        "years",
        "pages",
        "total",
        "price",
        "population",
        "name",
        "type",
        "license",
    ),
)
_CONTEXT_CHARS = 48
_CONTEXT_WORD = regex.compile(r"[^\W_]+")
_NO_CUE_DISTANCE = 99
# Split camelCase or snake_case identifiers into parts, and check whether a part is pronounceable.
_NAME_PART = regex.compile(r"\p{Lu}?\p{Ll}++|\p{Lu}+(?!\p{Ll})|\d++")
_PRONOUNCEABLE_WORD = regex.compile(
    r"(?i)(?=...)(?:[^aeiouy\d]{0,4}+[aeiouy]{1,3}+)++[^aeiouy\d]{0,5}+"
)
_CAMEL_CASE_BOUNDARY = regex.compile(r"(?<=[a-z]{2})(?=[A-Z][a-z])")
_YEAR = regex.compile(r"(?<!\d)(?:1[5-9]|20)\d\d(?!\d)")


def _contains_any(text: str, substrings: tuple[str, ...]) -> bool:
    return any(map(text.__contains__, substrings))


def _has_long_token_run(text: str) -> bool:
    """Check for 20 consecutive token characters, as a fast prefilter for the ``_LONG_TOKENS`` patterns."""
    return b"\1" * 20 in text.encode("ascii", "replace").translate(_IS_TOKEN_BYTE)


def find_certain_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches for each kind, excluding those that fail validation."""
    kinds = [
        kind
        for kind in _CERTAIN_PATTERNS
        if _contains_any(text, ("@",) if kind == "email" else _DIGITS)
    ]
    matches = (
        (kind, match)
        for kind in kinds
        for match in _CERTAIN_PATTERNS[kind].finditer(text)
    )
    return [
        Span(kind, *match.span())
        for kind, match in matches
        if _VALIDATORS[kind](match[0])
    ]


def _trim_iban_span(text: str, span: Span) -> Span:
    """Trim trailing groups to the longest valid IBAN, if any, since the pattern can overmatch uppercase text."""
    if span.kind != "bank_account":
        return span
    space_offsets = (
        end
        for end in reversed(range(span.start + _MIN_IBAN_CHARS, span.end))
        if text[end] == " "
    )
    valid_ends = (
        end
        for end in (span.end, *space_offsets)
        if iban_remainder(text[span.start : end]) == 1
    )
    return span._replace(end=next(valid_ends, span.end))


def find_candidate_spans(text: str) -> list[Span]:
    """Return all candidate spans, sorted. They may overlap each other and those from ``find_certain_spans``."""
    triggered = (
        (kind, pattern)
        for kind, triggers, pattern in _CANDIDATE_GENERATORS
        if _contains_any(text, triggers)
    )
    spans = {
        Span(kind, *match.span(1))
        for kind, pattern in triggered
        for match in pattern.finditer(text)
    }
    if _has_long_token_run(text):
        spans.update(
            Span("secret", *match.span())
            for pattern in _LONG_TOKENS
            for match in pattern.finditer(text)
        )
    return sorted(
        {
            _trim_iban_span(text, span)
            for span in spans
            if span.end - span.start >= _MIN_LENGTHS[span.kind]
        }
    )


def _character_class(char: str) -> int:
    checks = (
        char.strip() == "",
        char in "\"'",
        char.isdigit(),
        char.islower(),
        char.isupper(),
    )
    return (*checks, True).index(True)


def _cue_distance(words: list[str], cues: tuple[str, ...]) -> int:
    return next(
        (distance for distance, word in enumerate(words) if word in cues),
        _NO_CUE_DISTANCE,
    )


def _word_likeness(value: str) -> list[float]:
    """Compute features, such as pronounceability, that distinguish identifiers and prose from generated keys."""
    parts = _NAME_PART.findall(value)
    letters = "".join(filter(str.isalpha, parts)).lower()
    n_chars = sum(map(len, parts))
    n_pronounceable = sum(map(len, filter(_PRONOUNCEABLE_WORD.fullmatch, parts)))
    return [
        n_pronounceable / max(n_chars, 1),
        n_chars - n_pronounceable,
        n_chars / max(len(parts), 1),
        sum(map(str.isdigit, parts)),
        *(
            sum(map(letters.count, group)) / max(len(letters), 1)
            for group in ("aeiou", "jqxz")
        ),
        all(character.isalpha() or character in "_-." for character in value),
        value[0] in "$<{%*[" or value[-1] in ">}])",
        _contains_any(value, ("(", "[")),
    ]


def _classify_enclosing_pem_block(text: str, start: int) -> int:
    """Return 1 if ``start`` is inside a private key block, -1 inside any other PEM block, and 0 otherwise."""
    header_start = text.rfind("-----BEGIN", max(start - _MAX_BLOCK_CHARS, 0), start)
    if header_start < 0 or text.find("-----END", header_start, start) >= 0:
        return 0
    return 1 if _PRIVATE_KEY_HEADER.match(text, header_start) else -1


def extract_span_features(text: str, span: Span) -> list[float]:
    """Build a feature vector from a candidate's kind, value format, and surrounding characters and cue words."""
    value = text[span.start : span.end]
    before = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    after = text[span.end : span.end + _CONTEXT_CHARS]
    words_before = _CONTEXT_WORD.findall(_CAMEL_CASE_BOUNDARY.sub(" ", before).lower())[
        ::-1
    ]
    words_after = _CONTEXT_WORD.findall(after.lower())
    classes = [_character_class(character) for character in value]
    counts = Counter(value)
    group_lengths = [len(group) for group in _CONTEXT_WORD.findall(value)] or [0]
    return [
        *(span.kind == kind for kind in PII_KINDS),
        _VALIDATORS[span.kind](value),
        len(value),
        len(_extract_digits(value)),
        *(
            classes.count(character_class) / len(value)
            for character_class in range(2, 6)
        ),
        *(counts[symbol] for symbol in " .-/(+:@_="),
        *(
            len(group_lengths),
            group_lengths[0],
            group_lengths[-1],
            min(group_lengths),
            max(group_lengths),
        ),
        value[0] == "0",
        len(_YEAR.findall(value)) / len(group_lengths),
        *_word_likeness(value),
        max(
            sum(counts[digit] for digit in f"0123456789{letters}")
            for letters in ("abcdef", "ABCDEF")
        )
        / len(value),
        sum(left != right for left, right in zip(classes, classes[1:])) / len(value),
        -sum(count * math.log2(count / len(value)) for count in counts.values())
        / len(value),
        _character_class(before[-1:]),
        _character_class(after[:1]),
        before.rstrip(" \"'").endswith(("=", ":")),
        after[:1] == "@",
        "/" in before.rpartition(" ")[2].rpartition("\n")[2],
        _classify_enclosing_pem_block(text, span.start),
        _cue_distance(words_before, PASSWORD_CUES),
        _cue_distance(
            _CONTEXT_WORD.findall(value[:_CONTEXT_CHARS].lower()), NON_PII_CUES
        ),
        _cue_distance(words_before, CUES[span.kind]),
        _cue_distance(words_after, CUES[span.kind]),
        _cue_distance(words_before, NON_PII_CUES),
    ]
