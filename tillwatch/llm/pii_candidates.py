"""SQL that proposes spans of personal data in a ``text`` and describes each for a classifier.

Everything happens within the document's row, in time that is close to linear in its length.
Positions are code points from 0, and a span's end is exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from tillwatch.llm.frames import let

CONTEXT_CHARS = 32


def digits(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]+', '')"


def passes_luhn(value: str) -> str:
    """The check digit of payment cards."""
    weighted = "(digit, place) -> int(digit) + place % 2 * (int(digit) - IF(digit > '4', 9, 0))"
    terms = f"transform(reverse(regexp_extract_all({value}, '[0-9]', 0)), {weighted})"
    return f"aggregate({terms}, 0L, (total, term) -> total + term) % 10 = 0"


def passes_mod_97(value: str) -> str:
    """The check digits of international bank account numbers."""
    chars = (
        f"regexp_extract_all(substring({value}, 5) || left({value}, 4), '[0-9A-Z]', 0)"
    )
    appended = "(rest, char) -> int(string(rest) || conv(char, 36, 10)) % 97"
    return f"aggregate({chars}, 0, {appended}) = 1"


@dataclass(frozen=True)
class CandidateGenerator:
    """Proposes the leftmost matches of a pattern that do not overlap each other.

    Attributes:
        lead: a pattern that must come just before the span.
        needs: a cheap test of ``text`` or ``has_digit`` without which nothing can match.
        valid: a test of the matched ``value``.
        cues: words that announce this kind of data.
    """

    kind: str
    pattern: str
    lead: str = ""
    needs: str = "has_digit"
    valid: str = "true"
    cues: str = ""


# These are personal by their form alone. Their repeats never give anything back and start only at
# the start of a run, which changes no match but keeps very long runs cheap and off the stack.
HIGH_CONFIDENCE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="contains(text, '@')",
    ),
    CandidateGenerator(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        valid="forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int), 256) <= 255)",
    ),
    CandidateGenerator(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        valid=f"length({digits('value')}) <= 19 AND {passes_luhn('value')}",
    ),
    CandidateGenerator(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        valid=f"length({digits('value')}) IN ({', '.join(map(str, range(9, 16)))})",
    ),
)

_SECRET_CUES = "password|passwd|pwd|passphrase|secret|token|key|credentials?|bearer"

# These also match much that is harmless. The classifier decides.
AMBIGUOUS_GENERATORS = (
    CandidateGenerator(
        "spelled_email",
        r"(?<![\w.+-])[\w.+-]++(?: ?[\[(]at[\])] ?| at | AT | @ )[\w-]++"
        r"(?:(?: ?[\[(]dot[\])] ?| dot | DOT |\.)[a-z]{2,}+){1,4}+",
        needs=r"text RLIKE r'\.[a-z]|[ \[(](?:dot|DOT)[ \])]'",
        cues="e?-?mail|write to|contact|reach me",
    ),
    CandidateGenerator(
        "other_phone",
        r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]?\d{4}(?!\w)",
        cues="call|phone|telephone|tel|mobile|cell|fax",
    ),
    CandidateGenerator(
        "other_card",
        r"(?<!\w)(?:\d{4}(?:[ .-]\d{4}){3}|\d{4}[ .-]\d{6}[ .-]\d{5}|\d{13,19})(?!\w)",
        cues="card|visa|mastercard|amex",
    ),
    CandidateGenerator(
        "national_id",
        r"(?<![\w-])\d{3}[ -]?\d{2}[ -]?\d{4}(?![\w-])",
        cues="ssn|social security|passport|tax id|national id",
    ),
    CandidateGenerator(
        "bank_account",
        r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?(?!\w)",
        cues="iban|account",
    ),
    CandidateGenerator(
        "device_address",
        r"(?<![\w:])(?:\p{XDigit}{0,4}:){2,7}\p{XDigit}{1,4}(?![\w:])",
        cues="mac|ipv6|ip|address",
    ),
    CandidateGenerator(
        "birth_date",
        r"(?<![\w./-])\d{1,4}[./-]\d{1,2}[./-]\d{2,4}(?![./-]?\w)",
        cues="born|birth|dob|birthday",
    ),
    CandidateGenerator(
        "street_address",
        r"(?<![\w.-])\d{1,5}(?: \p{Lu}\p{Ll}++){2,3}",
        cues="street|road|avenue|lane|drive|boulevard|lives at|address",
    ),
    CandidateGenerator(
        "person_name",
        r"\p{Lu}\p{Ll}++(?<!Dear|Mrs|Mr|Ms|Dr) \p{Lu}\p{Ll}++",
        lead=" ",
        needs="true",
        cues="mrs?|ms|dr|dear|name|signed|patient",
    ),
    CandidateGenerator(
        "secret",
        r"[^\s\x22\x27,;]{6,}(?<!\.)",
        lead=r"[=:] ?[\x22\x27]?",
        needs="true",
        cues=_SECRET_CUES,
    ),
    CandidateGenerator(
        "access_key",
        r"(?<![\w-])(?=[\w-]{20})(?![A-Z]?[a-z_-]++(?!\w))[\w-]++",
        needs="true",
        cues=_SECRET_CUES,
    ),
)

PII_KINDS = tuple(
    generator.kind for generator in HIGH_CONFIDENCE_GENERATORS + AMBIGUOUS_GENERATORS
)

_NON_PII_CUES = (
    "order|invoice|serial|tracking|ticket|sku|isbn|part|version|build|commit|sha\\d*|md5|checksum"
    "|hash|total|released|updated|published|due|timestamp"
)
_CUE_GAP_PATTERN = r"(?:\W{1,3}(?:is|on|at|me|us|number|no|id)){0,2}\W{0,5}$"


def _cue_pattern(words: str, then: str = r"(?![a-z])") -> str:
    return f"r'(?i)(?<![a-z])(?:{words}){then}'"


def _kind_cue_sql(where: str, then: str = r"(?![a-z])") -> str:
    cases = (
        f"WHEN '{each.kind}' THEN {where} RLIKE {_cue_pattern(each.cues, then)}"
        for each in AMBIGUOUS_GENERATORS
    )
    return f"CASE span.kind {' '.join(cases)} END"


FEATURES = {
    **{
        f"is_{each.kind}": f"span.kind = '{each.kind}'" for each in AMBIGUOUS_GENERATORS
    },
    "length": "length(span.value)",
    "digits": "regexp_count(span.value, '[0-9]')",
    "capitals": "regexp_count(span.value, '[A-Z]')",
    "small_letters": "regexp_count(span.value, '[a-z]')",
    "groups": "regexp_count(span.value, '[0-9A-Za-z]+')",
    "hyphens": "regexp_count(span.value, '-')",
    "bracketed": r"span.value RLIKE r'^\+|\(\w+\)|\[\w+\]'",
    "hexadecimal": r"span.value RLIKE r'^\p{XDigit}++$'",
    "placeholder": r"span.value RLIKE r'^[$<{*/]|^x++$'",
    "key_prefix": "span.value RLIKE '^(?:AKIA|ASIA|AIza|gh[pousr]_|[sp]k[-_]|xox[abp]-|eyJ)'",
    "known_domain": r"span.value RLIKE r'\W(?:com|org|net|edu|gov|io|de|fr|es|uk)$'",
    "spelt_dot": r"span.value RLIKE r'(?i)\Wdot\W'",
    "checksum": (
        f"CASE span.kind WHEN 'other_card' THEN {passes_luhn('span.value')}"
        f" WHEN 'bank_account' THEN {passes_mod_97('span.value')} ELSE false END"
    ),
    "cue_within": _kind_cue_sql("span.value"),
    "cue_nearby": _kind_cue_sql("before"),
    "cue_adjoining": _kind_cue_sql("before", _CUE_GAP_PATTERN),
    "impersonal_cue": f"before RLIKE {_cue_pattern(_NON_PII_CUES, _CUE_GAP_PATTERN)}",
    "after_symbol": "before RLIKE '[$€£#/]$'",
}


def with_document_context(body: str) -> str:
    """SQL that evaluates a body in which the other functions of this module may be used."""
    wide = let(
        "wide", "encode(text, 'UTF-32')", let("has_digit", "text RLIKE '[0-9]'", body)
    )
    return let("text", "make_valid_utf8(coalesce(text, ''))", wide)


def excerpt(start: str, end: str) -> str:
    """A part of the text. Its UTF-32 form is cut, which needs no scan up to the start."""
    part = f"substring(wide, 4 * ({start}) + 1, 4 * (({end}) - ({start})))"
    return f"decode(X'0000FEFF' || {part}, 'UTF-32')"


def prefix_scan(numbers: str, combined: str) -> str:
    """Running sums or maxima of an array in a logarithmic number of passes over it.

    ``combined`` is SQL for what an ``earlier`` and a ``later`` value give together.
    """
    merged = let("earlier", "so_far[place - shiftleft(1, pass)]", combined)
    step = f"transform(so_far, (later, place) -> IF(place < shiftleft(1, pass), later, {merged}))"
    passes = "sequence(0, int(log2(size(numbers) + 0.5)))"
    return let(
        "numbers", numbers, f"aggregate({passes}, numbers, (so_far, pass) -> {step})"
    )


def candidate_spans(generators: tuple[CandidateGenerator, ...]) -> str:
    """The ``kind``, ``start``, ``end`` and ``value`` of the generators' spans. They may overlap."""
    return f"concat({', '.join(map(_match_spans, generators))})"


def features() -> str:
    """The ``FEATURES`` of a doubtful ``span``, as an array of integers."""
    before = excerpt(f"greatest(span.start - {CONTEXT_CHARS}, 0)", "span.start")
    return let(
        "before", before, f"array({', '.join(f'int({f})' for f in FEATURES.values())})"
    )


def _match_spans(generator: CandidateGenerator) -> str:
    """No function gives the places of all matches, so they are added up from the gaps between."""
    pattern = f"r'{generator.lead}({generator.pattern})'"
    gaps = f"slice(split(text, {pattern}), 1, size(hits))"
    ends = prefix_scan(
        f"zip_with({gaps}, hits, (gap, hit) -> length(gap || hit))", "earlier + later"
    )
    span = (
        f"named_struct('kind', '{generator.kind}', 'start', stop - length(value), 'end', stop,"
        " 'value', value)"
    )
    checked = f"(value, stop) -> IF({generator.valid}, {span}, NULL)"
    spans = f"zip_with(regexp_extract_all(text, {pattern}, 1), {ends}, {checked})"
    found = f"IF(size(hits) = 0, array(), filter({spans}, found -> found IS NOT NULL))"
    hits = f"IF({generator.needs}, regexp_extract_all(text, {pattern}, 0), array())"
    return let("hits", hits, found)
