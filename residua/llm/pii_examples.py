"""Generate synthetic training data for the PII model when no annotated corpus is available.

All values are randomly generated rather than taken from real people. PII values and hard negatives are
embedded in filler text, with and without cue words. Most keys use a randomly generated format, so the
model cannot memorize a list of prefixes and is calibrated on unseen formats.
"""

import string
from collections.abc import Iterator
from random import Random
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from residua.llm import filler
from residua.llm.pii_candidates import (
    CUES,
    NON_PII_CUES,
    PASSWORD_CUES,
    Span,
    iban_remainder,
    luhn_remainder,
)

# Format placeholders, each replaced by a random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "&": "0123456789abcdef",
    "^": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
    "§": string.ascii_letters + string.digits + "_-",
    "¶": string.ascii_letters + string.digits + "+/",
    "£": string.ascii_letters,
    "¢": string.ascii_lowercase + string.digits,
    "¡": "!#$%&*@_",
}
# Placeholders for a synthetic word in lower, title or upper case, and for a cue word that indicates a secret.
_WORD_CASES = {"~": str.lower, "¬": str.title, "°": str.upper}
_CUE_PLACEHOLDER = "¤"
_ONSETS = (
    "",
    "",
    "ch",
    "st",
    "pr",
    "tr",
    "th",
    "sh",
    "cl",
    "qu",
    "str",
    *"bccddfghjkllmmnnpprrssttvw",
)
_VOWELS = ("ea", "ou", "io", "y", *"aaeeeiioou")
_CODAS = ("", "", "", "", "nd", "ng", "st", "ck", "ct", "sch", "tz", "x", *"dlmnnrrsst")

# Formats that are PII regardless of context. A trailing ? is the Luhn check digit; ?? are IBAN check digits.
_UNAMBIGUOUS_FORMATS = {
    "email": (
        *(
            "~.~@~.com",
            "~ [at] ~ [dot] org",
            "~(at)~.de",
            "~## AT ~ DOT com",
            "~ at ~ dot net",
            "~é@~ü.fr",
        ),
        *("~.~{AT}~-~.net", "~.~ at ~-~ dot org"),
    ),
    "ip": (
        "2001:db8:&&&&:&&&:&&&&:&&:&&&&:&&&&",
        "2001:db8::&&&&:&&&",
        "fe80::&&&&:&&&&:&&&:&&&&",
    ),
    "card": (
        "4##############?",
        "4###########?",
        "5### #### #### ###?",
        "4###.####.####.###?",
        "37##-######-####?",
    ),
    "phone": (
        "(%##) %##-####",
        "%##-%##-####",
        "%##.%##.####",
        "+1 (%##) %##-####",
        "+49 ### #######",
    ),
    "national_id": ("1##-%#-%###", "4##-%#-%###", "5##-%#-%###"),
    "bank_account": (
        "DE??##################",
        "FR?? #### #### #### #### #### ###",
        "GB?? ^^^^ #### #### #### ##",
    ),
    "secret": (
        "AKIA" + "^" * 16,
        "ghp_" + "*" * 36,
        "sk-" + "*" * 32,
        "xoxb-##########-" + "*" * 24,
    ),
}
# Formats that are PII only when preceded by a cue for their kind.
_AMBIGUOUS_FORMATS = {
    "phone": (
        "%#########",
        "%##-####",
        "0### #######",
        "0# ## ## ## ##",
        "0##/#######",
        "%## ### ###",
    ),
    "national_id": ("2## %# %###",),
    "secret": (
        *("&" * n for n in (12, 18, 24, 32, 40, 64)),
        *("*" * n for n in (10, 12, 16)),
        "&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&",
    ),
}
_PASSWORD_FORMATS = (
    "~#",
    "~##",
    "¬##¡",
    "¬¡20##",
    "~¬#",
    "¬#~¡#",
    "**¡*****¡*",
    "********",
    "£££#£££££#££££",
    "¢" * 12,
)
# Hard negatives that can follow a cue for a secret: prose, code identifiers and placeholders.
_PLAIN_WORD_FORMATS = ("~", "~", "~", "~~", "~~", "¬")
_NON_SECRET_FORMATS = (
    *(
        "~_~",
        "~_¤",
        "~¬",
        "¬¬",
        "~-~",
        "°_°",
        "~.~",
        "~.~_¤",
        "~_~()",
        "~.~(~)",
        "~.~[",
        "~[#]",
    ),
    *("${°_°}", "$°_°", "<~-¤>", "{{~}}", "{¤}", "~_¤_~", "/~/~/~.~", "xxxxxxxx"),
)
# Formats that are never PII. A trailing ¿ is any digit except the Luhn check digit.
_DATE_FORMATS = (
    "20##-0#-1#",
    "1#.0#.19##",
    "0#/2#/20##",
    "19##-20##",
    "18##-19##",
    "20##/20##",
    "19## 19## 20##",
)
_COUNT_FORMATS = (
    *(
        "%#####",
        "%######",
        "%#######",
        "% ### ###",
        "%# ### ###",
        "%.###.###",
        "%####.##",
    ),
    *(
        "%###-%###",
        "%####-%####",
        "%#####-%#####",
        "%########",
        "%##.######",
        "%#.#######",
    ),
)
_NON_PII_FORMATS = (
    *(*_DATE_FORMATS, "1#:3#:4#", "### ### ###.##", "##.###.###", "######"),
    *(
        "#.##.####",
        "##.######",
        "978-#-###-#####-#",
        "978#########¿",
        "16##########¿",
        "###############¿",
    ),
    *(
        "#### #### #### ###¿",
        "## ## ## ##",
        "9##-00-####",
        "AB00############",
        "&&:&&:&&",
        "~~~",
        "~_~_~",
        "~-~",
    ),
    *(
        "&&&&&&&&-&&&&-&&&&-&&&&-&&&&&&&&&&&&",
        "https://~.org/~/20##/~-~-~-~",
        "/~/~/~_~#/~/~",
        "~@#.##.#",
    ),
    *(
        "~¬¬¬¬",
        "¬¬¬¬#",
        "^^^¬¬¬¬",
        "°_°_°_°",
        "°_°#_°_°",
        "°°°°",
        "~_~_~##_~_v#",
        "~-~-~-~-20##",
        "¬-¬-¬-¬",
    ),
    *(
        "sk-~-~-~",
        "~.~.~.¬¬¬¬",
        "~.~_~_~_~_~",
        "~-~-~-#.#.#-~_##.~",
        "°_20######_######_~.~",
        "~/¬¬/¬¬.~",
    ),
    "~-~-~-~.~.com",
    *(
        "https://~.com/~/" + "§" * 33 + "/~",
        "https://~.com/~/" + "&" * 40,
        "~-~." + "&" * 20 + ".js",
        "0x" + "&" * 24,
    ),
    *(
        "sha512-" + "¶" * 86 + "==",
        "data:image/png;base64," + "¶" * 120,
        "https://~.com/~?~=~+~",
    ),
    *("20##-0#-1# 1#:3#:4#", "### 20##-1#-2# 0#:3#", "1##.1##.#.#/2#"),
    *("(19##) %##-%##", "(20##) %###-%###", "(%#) %##"),
)
_QUOTES = ("'", '"')
_PREFIX_TEMPLATES = ("{} ", "{}: ", "{} is ", "{} no. ", "{}=")
_ASSIGNMENT_TEMPLATES = (
    "{}=",
    "{}: ",
    '{} = "',
    "{} = ",
    '"{}": "',
    "api_{}='",
    "?{}=",
    "{} ",
    "{} is ",
)


def _generate_word(random: Random) -> str:
    return "".join(
        random.choice(part)
        for part in (_ONSETS, _VOWELS, _CODAS) * random.choice((1, 2, 2, 3))
    )


def _value(random: Random, fmt: str) -> str:
    def expand_placeholder(symbol: str) -> str:
        if symbol in _WORD_CASES:
            return _WORD_CASES[symbol](_generate_word(random))
        return random.choice(
            CUES["secret"]
            if symbol == _CUE_PLACEHOLDER
            else _ALPHABETS.get(symbol, symbol)
        )

    value = "".join(map(expand_placeholder, fmt))
    if "??" in value:
        return value.replace(
            "??", f"{98 - iban_remainder(value.replace('??', '00')):02}"
        )
    if value[-1] in "?¿":
        checksum_offset = 0 if value[-1] == "?" else random.randint(1, 9)
        return value[:-1] + str(
            (checksum_offset - luhn_remainder(value[:-1] + "0")) % 10
        )
    return value


def _generate_key_format(random: Random) -> str:
    """Generate a realistic API key format with an optional prefix and one or more random segments."""
    alphabet = random.choice("****§§§¶£¢^&")
    sep = random.choice("__--.")
    prefix = "".join(random.choices(string.ascii_lowercase, k=random.randint(2, 5)))
    prefix = (
        random.choice(
            (prefix, prefix, prefix.upper(), "~", f"{prefix}{sep}~", f"{prefix}{sep}v#")
        )
        + sep
    )
    parts = [
        alphabet
        * random.choice(
            (32, 40, 64)
            if alphabet == "&"
            else (20, 22, 24, 28, 32, 36, 40, 48, 64, 90)
        )
    ]
    parts += [
        alphabet * random.randint(6, 40) for _ in range(random.choice((0, 0, 0, 1, 2)))
    ]
    return prefix * (alphabet == "&" or random.random() < 0.7) + sep.join(
        random.sample(parts, len(parts))
    )


def _generate_pem_block(random: Random, label: str) -> str:
    widths = [random.choice((64, 70))] * random.randint(1, 6) + [random.randint(16, 60)]
    lines = [_value(random, "¶" * width) for width in widths]
    lines = [
        f"-----BEGIN {label}-----",
        *lines,
        *[f"-----END {label}-----"] * (random.random() < 0.8),
    ]
    return random.choice(("\n", "\n", "\\n", " ")).join(lines)


class _Mention(NamedTuple):
    """A value with its leading and trailing text and its PII kind (``None`` for non-PII)."""

    introduction: str
    value: str
    kind: str | None
    closing: str = ""


def _generate_prefix(random: Random, cues: tuple[str, ...], kind: str | None) -> str:
    cue = random.choice((str.lower, str.lower, str.capitalize, str.upper))(
        random.choice(cues)
    )
    return random.choice(
        _ASSIGNMENT_TEMPLATES if kind == "secret" else _PREFIX_TEMPLATES
    ).format(cue)


def _generate_secret_mention(random: Random) -> _Mention:
    """Generate a key, password or PEM block, or a hard negative in a similar context."""
    cue, non_pii_cue, neutral_cue = (
        _generate_prefix(random, cues, "secret")
        for cues in (CUES["secret"], NON_PII_CUES, ("~",))
    )
    key = _value(random, _generate_key_format(random))
    neutral_cue = _value(random, neutral_cue)
    draw = random.random()
    if draw < 0.35:
        return _Mention(random.choice(("", "", cue, neutral_cue)), key, "secret")
    if draw < 0.4:
        return _Mention(
            non_pii_cue,
            _value(random, random.choice("*¶¢") * random.randint(20, 64)),
            None,
        )
    if draw < 0.44:
        jwt = _value(
            random,
            ".".join(
                start + "§" * random.randint(17, 90) for start in ("eyJ", "eyJ", "")
            ),
        )
        return _Mention(random.choice(("", cue, non_pii_cue)), jwt, "secret")
    if draw < 0.5:
        label = random.choice(("", "RSA ", "EC ", "OPENSSH ")) + random.choice(
            ("PRIVATE KEY", "PUBLIC KEY")
        )
        label = random.choice((label, label, label, "CERTIFICATE"))
        return _Mention(
            random.choice(("", cue)),
            _generate_pem_block(random, label),
            "secret" if "PRIVATE" in label else None,
        )
    if draw < 0.58:
        kind = random.choice(("secret", "secret", "secret", None))
        fmt = random.choice(
            (*_PASSWORD_FORMATS, "~", "~", "°") if kind else ("${°}", "<¤>", "{~}")
        )
        url_prefix, host = _value(random, "~://~:"), random.choice(
            ("@~/~", "@~:####/~", "@~.~.com", "@~-~.~.org/~/~.git")
        )
        return _Mention(
            random.choice(("", non_pii_cue)) + url_prefix,
            _value(random, fmt),
            kind,
            _value(random, host),
        )
    if draw < 0.72:
        cue = _generate_prefix(random, (*PASSWORD_CUES, "secret"), "secret")
        fmt = random.choice(
            _PASSWORD_FORMATS + _PLAIN_WORD_FORMATS * cue.endswith(_QUOTES)
        )
        prefix, kind = random.choice(
            ((cue, "secret"), (cue, "secret"), (non_pii_cue, None), (neutral_cue, None))
        )
        return _Mention(prefix, _value(random, fmt), kind)
    formats = _NON_SECRET_FORMATS + _PLAIN_WORD_FORMATS * (
        not cue.endswith(_QUOTES) or "key" in cue.lower()
    )
    return _Mention(cue, _value(random, random.choice(formats)), None)


def _generate_phone_format(random: Random) -> str:
    """Generate a national phone number format of 9 to 11 grouped digits, usually starting with a trunk prefix."""
    group_lengths = []
    while not 9 <= sum(group_lengths) <= 11:
        group_lengths = [
            random.randint(2, 5),
            *random.choices((2, 3, 3, 4, 4, 6, 7, 8), k=random.randint(1, 4)),
        ]
    area, sep = random.choice("00%") + "#" * (group_lengths[0] - 1), random.choice(
        "   -"
    )
    return (f"({area}) " if random.random() < 0.2 else area + sep) + sep.join(
        "#" * size for size in group_lengths[1:]
    )


def _generate_phone_mention(random: Random) -> _Mention:
    """Generate a phone number or a hard negative (e.g. a count or date), separated from its cue by up to three words."""

    def generate_cue_phrase(cues: tuple[str, ...], min_words: int = 0) -> str:
        filler_words = (
            _generate_word(random)[: random.randint(2, 7)]
            for _ in range(random.randint(min_words, 3))
        )
        return " ".join((random.choice(cues), *filler_words)) + random.choice(
            (" ", " ", ": ")
        )

    number = _value(random, _generate_phone_format(random))
    draw = random.random()
    if draw < 0.5:
        return _Mention(generate_cue_phrase(CUES["phone"]), number, "phone")
    if draw < 0.65:
        return _Mention(generate_cue_phrase(NON_PII_CUES), number, None)
    if draw < 0.7:
        return _Mention(
            generate_cue_phrase(CUES["phone"], min_words=2),
            _value(random, "%## ### ###"),
            None,
        )
    return _Mention(
        generate_cue_phrase(CUES["phone"]),
        _value(random, random.choice(_COUNT_FORMATS + _DATE_FORMATS)),
        None,
    )


def _generate_ipv6_mention(random: Random) -> _Mention:
    """Generate a compressed IPv6 address, or a similar-looking qualified name or slice expression."""
    if random.random() < 0.35:
        alphabet = random.choice(("abcdef", "abcdef", string.digits))
        scope, member = (
            "".join(random.choices(alphabet, k=random.randint(2, 4))) for _ in range(2)
        )
        return _Mention("", f"{random.choice((scope, scope.title()))}::{member}", None)
    head, tail = (
        [
            "&" * random.choice((1, 2, 3, 4, 4))
            for _ in range(random.randint(min_groups, 3))
        ]
        for min_groups in (0, 1)
    )
    fmt = (
        ":".join(
            (random.choice(("2a0#", "2001:db8", "260#:&&&&", "fd#&", "fe80")), *head)
        )
        + "::"
        + ":".join(tail)
    )
    return _Mention(
        random.choice(("", _generate_prefix(random, CUES["ip"], "ip"))),
        _value(random, fmt),
        "ip",
    )


def _generate_mention(random: Random) -> _Mention:
    def generate_non_pii_prefix(kind: str | None) -> str:
        return random.choice(
            (
                "",
                *(
                    _generate_prefix(random, cues, kind)
                    for cues in (NON_PII_CUES, (_generate_word(random),))
                ),
            )
        )

    draw = random.random()
    if draw < 0.35:
        return _generate_secret_mention(random)
    if draw < 0.55:
        kind = random.choice(list(_UNAMBIGUOUS_FORMATS))
        prefix = random.choice(("", _generate_prefix(random, CUES[kind], kind)))
        return _Mention(
            prefix, _value(random, random.choice(_UNAMBIGUOUS_FORMATS[kind])), kind
        )
    if draw < 0.73:
        kind, fmt = random.choice(
            [
                (kind, fmt)
                for kind, formats in _AMBIGUOUS_FORMATS.items()
                for fmt in formats
            ]
        )
        if random.random() < 0.5:
            return _Mention(
                _generate_prefix(random, CUES[kind], kind), _value(random, fmt), kind
            )
        return _Mention(generate_non_pii_prefix(kind), _value(random, fmt), None)
    if draw < 0.77:
        return _Mention(
            _generate_prefix(random, CUES["phone"], None),
            _value(random, random.choice(_DATE_FORMATS)),
            None,
        )
    return _Mention(
        generate_non_pii_prefix(random.choice((None, "secret"))),
        _value(random, random.choice(_NON_PII_FORMATS)),
        None,
    )


def example_text(seed: int) -> tuple[str, list[Span]]:
    """Generate one synthetic text and its labelled PII spans."""
    random, text, spans = Random(seed), "", []
    for generate_mention in (
        *[_generate_mention] * 6,
        random.choice(
            (
                _generate_phone_mention,
                _generate_phone_mention,
                _generate_ipv6_mention,
                _generate_secret_mention,
            )
        ),
    ):
        prefix, value, kind, suffix = generate_mention(random)
        text += filler.words(random, 1, 12) + random.choice("   \n") + prefix
        if kind:
            spans.append(Span(kind, len(text), len(text) + len(value)))
        quote = prefix[-1] if prefix.endswith(_QUOTES) else ""
        text += value + suffix + quote + random.choice((" ", " ", ". ", ", ", "\n"))
    return text, spans


def generate_example_texts(spark: SparkSession, n_texts: int = 5000) -> DataFrame:
    """Generate a DataFrame of ``text`` and ``spans`` for ``fit_pii_model``. Deterministic for a given ``n_texts``."""
    spans_type = pa.list_(
        pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    )

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = zip(*map(example_text, batch["id"].to_pylist()))
            yield pa.record_batch({"text": texts, "spans": pa.array(spans, spans_type)})

    schema = (
        "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
    )
    return spark.range(n_texts).mapInArrow(generate_batches, schema)
