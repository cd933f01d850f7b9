"""Synthetic training sentences with labelled PII spans and hard negatives.

Corpora rarely include span annotations, and real PII should not be stored in a training set. Each
value is randomly generated from a pattern, where ``#`` is a digit, ``^`` an uppercase letter, ``~``
a lowercase letter, ``%`` a hex digit, ``&`` a letter or digit, and ``??`` valid check digits.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillwatch.llm.frames import let
from tillwatch.llm.pii_candidates import passes_luhn, passes_mod_97

_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "~": string.ascii_lowercase,
    "%": "0123456789abcdef",
    "&": string.ascii_letters + string.digits,
}


class PiiTemplate(NamedTuple):
    """Prefixes and value patterns, each ``|``-delimited. An empty ``kind`` means non-PII."""

    kind: str
    leads: str
    shapes: str


_CARD_PATTERNS = (
    "4#############??|5### #### #### ##??|4###.####.####.##??|37## ###### ###??"
)
_DATE_PATTERNS = "19##-0#-1#|0#/1#/19##|2#.0#.19##|#/#/##"
_HASH_PATTERNS = f"{'%' * 32}|{'%' * 40}|{'%' * 64}"
_NAME_PATTERNS = "^~~~ ^~~~~|^~~~~~ ^~~~~~~|^~~ ^~~~~~~~~"
_PASSWORD_PATTERNS = (
    f"&&&&&&&&|^~~~~~##!|~~~~~~#|{'%' * 18}|{'&' * 14}|{'&' * 32}|{_HASH_PATTERNS}"
)
_REFERENCE_PREFIXES = (
    "order |Invoice no. |serial number |tracking id: |ticket #|SKU |ISBN |timestamp "
)

PII_TEMPLATES = (
    PiiTemplate(
        "spelled_email",
        "||email |write to |Contact: ",
        "~~~~ [at] ~~~~~ [dot] com|~~~.~~~~(at)~~~~.org|~~~~~## at ~~~~~~ dot net"
        "|~~~~~~ AT ~~~~ DOT co DOT uk|~~~[at]~~~~~~.~~",
    ),
    PiiTemplate(
        "spelled_email",
        "email |write to |E-mail: ",
        "~~~~ at ~~~~~.com|~~.~~~~ @ ~~~~.org",
    ),
    PiiTemplate(
        "", "||read ", "more at ~~~~~.com|available at ~~~.~~~~~.org|look at ~~~~.~~"
    ),
    PiiTemplate(
        "other_phone",
        "||call |Tel: |phone number is ",
        "(###) ###-####|###-###-####|###.###.####|+1 (###) ###-####|+44 ## #### ####",
    ),
    PiiTemplate(
        "other_phone",
        "call me at |mobile: |Fax ",
        "##########|0## #### ####|### ### ####",
    ),
    PiiTemplate(
        "",
        f"||$|{_REFERENCE_PREFIXES}",
        "#########|##########|###########|####-####-####",
    ),
    PiiTemplate(
        "",
        _REFERENCE_PREFIXES,
        "###-###-####|###-##-####|978##########|^^## #### #### ####",
    ),
    PiiTemplate("other_card", "|||card |Visa: ", _CARD_PATTERNS),
    PiiTemplate(
        "other_card",
        "card number |credit card: |Mastercard ",
        _CARD_PATTERNS.replace("?", "#"),
    ),
    PiiTemplate(
        "",
        f"|||{_REFERENCE_PREFIXES}",
        f"{'#' * 13}|{'#' * 16}|{'#' * 18}|#### #### #### ####",
    ),
    PiiTemplate("national_id", "|SSN |social security number: ", "###-##-####"),
    PiiTemplate("national_id", "SSN: |passport no. |tax id ", "#########|### ## ####"),
    PiiTemplate(
        "bank_account",
        "||IBAN |account: ",
        "DE?? #### #### #### #### ##|GB??^^^^##############|NL?? ^^^^ #### #### ##",
    ),
    PiiTemplate(
        "device_address",
        "||from |MAC |address ",
        "%%:%%:%%:%%:%%:%#|2001:db8:%%%%:%%%:%%%%:%%:%%%%:%%%%|fe80::%%%%:%%%:%%%%:%%%%",
    ),
    PiiTemplate("", "|at |ratio ", "1#:##:##|#:#:#|0#:##:##:##"),
    PiiTemplate(
        "birth_date",
        "born |born on |DOB: |date of birth: |birthday is ",
        _DATE_PATTERNS,
    ),
    PiiTemplate(
        "", "||on |released |Updated: |version |due ", f"{_DATE_PATTERNS}|#.#.##"
    ),
    PiiTemplate(
        "street_address",
        "||lives at |to ",
        "## ^~~~~ Street|#### ^~~~~~~ Avenue|# ^~~ ^~~~~ Road|### ^~~~~ Lane|## ^~~~~~ Drive",
    ),
    PiiTemplate(
        "", "|in |top ", "20## ^~~~~ ^~~~~~|## ^~~~ ^~~~~ ^~~~~~|# ^~~~~~~ ^~~"
    ),
    PiiTemplate(
        "person_name", "Mr. |Mrs |Dr. |Dear |my name is |Name: |signed ", _NAME_PATTERNS
    ),
    PiiTemplate("", "||in |the |about ", _NAME_PATTERNS),
    PiiTemplate(
        "secret",
        'password=|Password: |pwd=|token = "|api_key=|secret: "|DB_PASSWORD=|"key": "',
        _PASSWORD_PATTERNS,
    ),
    PiiTemplate(
        "", "password=|token: |api_key = ", "$^^^^^^^|<~~~~~~~~>|********|xxxxxxxx"
    ),
    PiiTemplate(
        "",
        'note: |~~~~=|~~~~~ = "|~~~~~~: |https:|width=|^~~~: ',
        "~~~~~~~|^~~~~~~~~.|//~~~~~.org/~~~|######|~~~~_~~~~()|~~~~~#|&&&&&&&&&&",
    ),
    PiiTemplate(
        "access_key",
        "|||key |use ",
        f"AKIA{'^' * 16}|AKIA^^#^^^^#^^^#^^^^|AKIA#^##^^#^^##^^^#^|ghp_{'&' * 36}|sk-{'&' * 32}",
    ),
    PiiTemplate(
        "access_key",
        "Bearer |token |secret is ",
        f"{'&' * 24}|{'&' * 40}|{_HASH_PATTERNS}",
    ),
    PiiTemplate(
        "",
        "|||commit |sha256 |checksum ",
        f"{_HASH_PATTERNS}|%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%|^^^^^^^_^^^^^_^^^^^^^^^",
    ),
    PiiTemplate(
        "", "", f"{'^' * 20}|{'^' * 23}|{'^' * 29}|^~~~~~~^~~~~~^~~~~~~~~|^^{'~' * 20}"
    ),
)

_FILLER_PATTERNS = (
    " | ~~~ ~~~~~ |. ^~~~ ~~ |, ~~~~~~~ ~~~~ ~~~ ~~~~~~ ~~ ~~~~~~~ ~~~~ | ~~~~ |.\\n~~ "
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6_000, seed: int = 0
) -> DataFrame:
    """Generate rows of ``text`` containing two values each, with the PII spans in ``marked``."""
    slots_df = spark.range(count).selectExpr(
        f"{_random_slot_sql(f'id, {seed}, 1')} AS one",
        f"{_random_slot_sql(f'id, {seed}, 2')} AS two",
    )

    def build_span(slot: str, prefix: str) -> str:
        end = f"length({prefix} || {slot}.value)"
        return f"named_struct('kind', {slot}.kind, 'start', length({prefix}), 'end', {end})"

    first_prefix = "one.lead"
    second_prefix = "one.lead || one.value || two.lead"
    spans = (
        f"array({build_span('one', first_prefix)}, {build_span('two', second_prefix)})"
    )
    return slots_df.selectExpr(
        f"{second_prefix} || two.value AS text",
        f"filter({spans}, span -> span.kind != '') AS marked",
    )


def _random_slot_sql(key: str) -> str:
    """Build SQL for a random template's ``kind``, ``lead`` and ``value``, seeded by ``key``."""

    def random_choice(choices: str, salt: str) -> str:
        index = f"int(pmod(xxhash64({key}, '{salt}'), size(choices)))"
        return let("choices", choices, f"choices[{index}]")

    def random_string(patterns: str, salt: str) -> str:
        hash_sql = f"xxhash64({key}, '{salt}', place)"
        cases = " ".join(
            f"WHEN '{symbol}' THEN substring('{chars}', int(pmod({hash_sql}, {len(chars)})) + 1, 1)"
            for symbol, chars in _ALPHABETS.items()
        )
        symbols = f"split({random_choice(f"split({patterns}, '[|]')", salt)}, '')"
        filled = (
            f"transform({symbols}, (sign, place) -> CASE sign {cases} ELSE sign END)"
        )
        return f"array_join({filled}, '')"

    templates = ", ".join(
        f"named_struct('kind', '{kind}', 'leads', '{prefixes}', 'shapes', '{patterns}')"
        for kind, prefixes, patterns in PII_TEMPLATES
    )
    candidates = (
        "transform(sequence(100, 199), n -> replace(draft, '??', right(string(n), 2)))"
    )
    checksum_valid = (
        f"IF(whole RLIKE '^[A-Z]', {passes_mod_97('whole')}, {passes_luhn('whole')})"
    )
    with_check_digits = f"IF(contains(draft, '??'), filter({candidates}, whole -> {checksum_valid})[0], draft)"
    prefix = f"{random_string(f"'{_FILLER_PATTERNS}'", 'gap')} || {random_string('family.leads', 'lead')}"
    value = let("draft", random_string("family.shapes", "value"), with_check_digits)
    slot = f"named_struct('kind', family.kind, 'lead', {prefix}, 'value', {value})"
    return let("family", random_choice(f"array({templates})", "family"), slot)
