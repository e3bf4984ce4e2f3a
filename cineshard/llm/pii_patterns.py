"""PII kinds and the patterns that the labelers use for each, in Java regex syntax.

Quantifiers are possessive and matches start only at token boundaries. This does not affect the
results, but keeps runtime linear and stack depth constant on a megabyte of letters or digits.
"""

from typing import NamedTuple

_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"

# Matches of these patterns are always treated as PII if they pass their kind's validator.
BASE_PATTERNS = {
    "email": rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _keyword_pattern(words: str) -> str:
    return rf"(?iuU)\b(?:{'|'.join(words.split())})\b"


# Gazetteers: given names, street types, and words in place names, organisation names and titles.
_GIVEN_NAMES = """
    ahmed alice ana andrea andreas anna anne antonio barbara bob carlos carmen charles claire daniel
    david elena elizabeth emily emma fatima francisco françois hans isabel isabelle james jane javier
    jean jennifer jessica john josé joseph juan julia jürgen karen klaus laura linda louis lucía luis
    lukas manuel maria maría marie mary michael michel miguel mohammed monika nathalie nicolas olivia
    patricia paul pedro peter philippe pierre richard robert sabine sarah sophie stefan susan thomas
    ursula william wolfgang
"""
_STREET_WORDS = (
    "street road avenue lane drive boulevard court square rue chemin calle avenida"
)
PUBLIC_NAMES = _keyword_pattern("""
    airport bank church city college company county foundation hospital institute international
    island licence license museum national new public river saint san santa school software
    united university
    """)
# Keywords indicating that the following number or hash is not PII.
NON_PII_CUES = (
    _keyword_pattern(
        "version release build commit checksum sha1 sha256 md5 isbn order invoice published"
    )
    + r"(?:\W+(?:no|number|id|is|on))?\W*$"
)
# Placeholders made of one repeated digit, UUIDs, and repeated words.
FALSE_POSITIVE_PATTERN = (
    r"^\D*+(\d)(?:\D*+\1){6,}+\D*$|^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-|^(\p{L}++) \2\b"
)
# An assignment operator preceding a value, as in a form or a configuration file.
ASSIGNMENT = r"""[=:] ?["']?$"""

_TITLES = "Mr Mrs Ms Dr Prof Herr Frau Madame Monsieur Señor Señora Dear Contact Call Ask Hello"
_PHONE_CUES = _keyword_pattern(
    "phone tel telephone telefon téléphone teléfono mobile cell fax call"
)
_MAIL_CUES = _keyword_pattern("email mail courriel correo contact write reach")
_EMAIL_TLDS = r"(?i)\b(?:com|org|net|edu|gov|de|fr|es|uk)$"
# Match 7 to 15 digits in complete groups, without consuming a following card number or IP address.
_PHONE_DIGITS = r"(?:[ ().-]{0,3}+\d){6,14}"
_NEXT_NUMBER = (
    r"[ (-]{1,3}+(?:\d{4}(?:[ -]?\d{4}){3}|\d{1,3}(?:\.\d{1,3}){3})(?![ -]?\d)"
)
_PHONE_SHAPE = rf"\+\d(?:{_PHONE_DIGITS}(?={_NEXT_NUMBER})|{_PHONE_DIGITS}(?!\d))"


class PiiPatternSpec(NamedTuple):
    """A permissive ``shape`` regex that extracts candidates, and the patterns that vote for them.

    ``strict`` and ``known`` are matched against the candidate, and ``cues`` against its left context.
    """

    shape: str
    strict: str | None
    known: str | None
    cues: str


# If several shapes match at the same position, the first one listed takes precedence.
KINDS = {
    "email": PiiPatternSpec(
        BASE_PATTERNS["email"], r"\.[A-Za-z]{2,}$", _EMAIL_TLDS, _MAIL_CUES
    ),
    "ip": PiiPatternSpec(
        BASE_PATTERNS["ip"],
        r"^[1-9]\d{0,2}(?:\.\d{1,3}){3}$",
        None,
        _keyword_pattern("ip address host server client login"),
    ),
    "card": PiiPatternSpec(
        r"\d(?:[ -]?\d){13,18}(?!\w)",
        r"^\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}$",
        r"^(?:4|5[1-5]|3[47]|6011)",
        _keyword_pattern("card visa mastercard amex karte carte tarjeta"),
    ),
    "phone": PiiPatternSpec(
        _PHONE_SHAPE, r"^\+\d{1,3}[ (.-]", r"^\+(?:1|33|34|41|43|44|49|52)", _PHONE_CUES
    ),
    "national_id": PiiPatternSpec(
        r"\d{3}-\d{2}-\d{4}(?![\w-])",
        r"^(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)",
        None,
        _keyword_pattern("ssn security taxpayer insurance"),
    ),
    "birth_date": PiiPatternSpec(
        r"(?:\d\d?[./]\d\d?[./]\d{4}|\d{4}-\d\d-\d\d)(?![\w-])",
        None,
        None,
        _keyword_pattern("born birth birthday dob geboren naissance nacimiento"),
    ),
    "local_phone": PiiPatternSpec(
        r"(?:\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[ .-]\d{3}[ .-]\d{4}|0\d(?:[ /.-]?\d){7,10})(?!\w)",
        r"^(?:\([2-9]\d\d\) ?|[2-9]\d\d-)[2-9]\d\d-\d{4}$|^0\d(?:[ .]\d\d){4}$",
        None,
        _PHONE_CUES,
    ),
    "address": PiiPatternSpec(
        r"\d{1,5}(?: \p{Lu}\p{Ll}++){2,3}",
        None,
        _keyword_pattern(_STREET_WORDS),
        _keyword_pattern("address lives resides adresse dirección"),
    ),
    "iban": PiiPatternSpec(
        r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        None,
        r"^(?:AT|BE|CH|DE|ES|FR|GB|IT|NL|PT)",
        _keyword_pattern("iban account konto compte cuenta"),
    ),
    "disguised_email": PiiPatternSpec(
        r"(?<!\.)[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        r"[\[(]dot[\])]",
        _EMAIL_TLDS,
        _MAIL_CUES,
    ),
    "secret": PiiPatternSpec(
        r"(?=[A-Za-z_-]*+\d)(?=[\d_-]*+[A-Za-z])[\w-]{16,}+",
        r"^(?:[A-Z]{4}[A-Z0-9]{16}|[a-z]{2,4}[_-](?:live_)?[A-Za-z0-9]{20,})$",
        r"^(?:AKIA|ASIA|AIza|gh[pos]_|glpat-|sk[_-]|xox[bp]-)",
        r"(?iu)password|passwd|passwort|contraseña|secret|token|bearer|(?:\b|_|api)key\b",
    ),
    "name": PiiPatternSpec(
        rf"(?=\p{{Lu}})(?!(?:{'|'.join(_TITLES.split())}|The) )"
        r"\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++){1,2}(?![\p{L}\d@])",
        None,
        "^" + _keyword_pattern(_GIVEN_NAMES),
        _keyword_pattern(f"{_TITLES} name named sincerely regards") + r"(?: is)?\W*$",
    ),
}

# Every shape starts with two capitalised words, or with optional letters and then a digit or symbol.
# This single lookahead rejects ordinary words, which would otherwise be scanned once per shape.
_CANDIDATE_PREFIX = r"\p{Alpha}*+ ?[0-9._%+@(\[-]|\p{Lu}\p{Ll}++ \p{Lu}"
_ANY_SHAPE = "|".join(spec.shape for spec in KINDS.values())
CANDIDATE = rf"(?<!\p{{L}})(?={_CANDIDATE_PREFIX})(?<![\w-])(?:{_ANY_SHAPE})"

# Every shape or base pattern match contains an at sign (plain or obfuscated), a digit, or a capitalised
# word mid-sentence. A new kind must match these prefilters and ``_CANDIDATE_PREFIX``, or extend them.
PREFILTER_STRINGS = ("@", "[at", "(at")
PREFILTER_PATTERNS = ("[0-9]", r" \p{Lu}(?<!\p{Punct} .)\p{Ll}")
