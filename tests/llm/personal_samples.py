"""English sentences with PII and hard negatives, written independently of the training texts.

All values are randomly generated.
"""

import string
from random import Random

from tests.llm import secret_samples

NAMES = ("anna", "jsmith", "m.keller", "li.wei", "support", "omar92")
HOSTS = ("example", "northwind", "uni-nowhere")
# Template placeholders: # is any digit, % is a digit from 2 to 8, and & is a hex digit.
ALPHABETS = {"#": string.digits, "%": "2345678", "&": secret_samples.HEX}

FORMATS = {
    "email": (
        "{}@{}.co.uk",
        "{} [at] {} [dot] com",
        "{} (at) {} (dot) edu",
        "{} at {} dot com",
        "{}[AT]{}.org",
    ),
    "ip": (
        "10.%#.%#.1##",
        "2a02:&&&&:&&&&::&&",
        "2001:0db8:&&&&:0000:0000:&&&&:&&&&:&&&&",
        "fd12:&&&&::1",
    ),
    "card": (
        "4### #### #### ###",
        "5###-####-####-###",
        "37## ###### ####",
        "6011###########",
    ),
    "phone": (
        "(%##) %##-####",
        "1-800-%##-####",
        "+44 20 %### ####",
        "020 %### ####",
        "07### ######",
        "%## %## ####",
    ),
    "national_id": ("%1#-%#-%###", "%1# %# %###"),
    "bank_account": (
        "NL00ABNA##########",
        "ES00 #### #### #### #### ####",
        "CH00 #### #### #### #### #",
    ),
}
SENTENCES = {
    "email": ("Questions go to {} as before.", "Reach the author ({}) for a copy."),
    "ip": ("The login came from {} last night.", "Blocked {}, then restarted."),
    "card": ("They paid with {} at the desk.", "Card number: {}, expires 04/29"),
    "phone": (
        "You can call me at {} after six.",
        "Tel.: {}",
        "Our phone number is {}.",
        "Reach the office on {} today.",
    ),
    "national_id": (
        "Social Security number: {}",
        "The form lists SSN {} for the applicant.",
    ),
    "bank_account": (
        "Please wire the deposit to {} this week.",
        "IBAN: {} BIC: ABCDEFGH",
    ),
    "secret": secret_samples.SENTENCES,
}
NON_PII_TEMPLATES = (
    "The city had %,###,### residents in 19##.",
    "Revenue rose to % ### ### ### euros.",
    "See pages %##-%## and 1###-1### of volume %.",
    "Your order number is %#########.",
    "ISBN 978-0-%##-#####-# is out of print.",
    "Logged at 202#-0%-1% 1#:3#:4# by the server.",
    "The method call returned %###### rows.",
    "The cell count reached %####### per litre.",
    "It lies at 4#.######, -7#.###### on the map.",
    "Scores were %# %# %# %# %# in the final.",
    "Patent US %,###,### B2 was granted.",
    "Use std::vector or Face::add here, see RFC %###.",
    "Request &&&&&&&&-&&&&-4&&&-a&&&-&&&&&&&&&&&& timed out.",
    "The drawing is numbered %##-%##-%##.",
    "Prices reach 1#####-%##### per ton.",
    "The call centre handled %######## requests.",
    "A ring of radius %##.###### m.",
)


def fill_template(template: str, rng: Random) -> str:
    return "".join(rng.choice(ALPHABETS.get(char, char)) for char in template)


def value(pii_type: str, rng: Random) -> str:
    """Generate a value of the given PII type, with valid check digits where applicable."""
    if pii_type == "secret":
        return secret_samples.key(rng.choice(list(secret_samples.KEY_FORMATS)), rng)
    raw_value = fill_template(rng.choice(FORMATS[pii_type]), rng).format(
        rng.choice(NAMES), rng.choice(HOSTS)
    )
    normalized = "".join(filter(str.isalnum, raw_value))
    if pii_type == "card":
        luhn_digits = "".join(
            str(int(digit) * (2 - index % 2))
            for index, digit in enumerate(reversed(normalized))
        )
        return f"{raw_value}{-sum(map(int, luhn_digits)) % 10}"
    if pii_type == "bank_account":
        numeric_iban = int(
            "".join(str(int(char, 36)) for char in normalized[4:] + normalized[:4])
        )
        return f"{raw_value[:2]}{98 - numeric_iban % 97:02}{raw_value[4:]}"
    return raw_value
