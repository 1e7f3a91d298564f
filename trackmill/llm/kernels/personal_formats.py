"""Detection patterns, validation and format-preserving pseudonymization for each PII type.

Each pseudonymizer returns the pseudonym for a match, or None if the match fails validation.
Permutations ignore punctuation and case, so a value stays linkable across formatting variants.
"""

import ipaddress
import math
import re
import string
from collections.abc import Callable, Sequence
from datetime import date

from trackmill.llm.kernels.feistel import Feistel

_ALPHANUMERIC = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_HEXADECIMAL = (string.digits, "abcdef", "ABCDEF")
_BASE32 = ("234567", "0189", string.ascii_uppercase)
_OCTETS_BY_WIDTH = [
    [str(octet) for octet in octets]
    for octets in (range(10), range(10, 100), range(100, 256))
]
_HEX = "[0-9A-Fa-f]"
# Treat up to 15 digits after a plus sign as a phone number, even if they happen to pass the Luhn check.
_LONG_E164_NUMBER = r"(?<=(?<![\w+])\+)[1-9]\d{12,14}(?!\d)"

# Accented Latin, Greek and Cyrillic letters, allowed in email addresses in addition to ASCII.
_NON_ASCII_LETTERS = (
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
)
_EMAIL_ALPHABETS = (
    *_ALPHANUMERIC,
    *_NON_ASCII_LETTERS,
    *map(str.upper, _NON_ASCII_LETTERS),
)
_DOMAIN_LABEL = f"[{''.join(_EMAIL_ALPHABETS)}-]{{1,63}}"

# Country codes by IBAN length (ISO 13616).
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|TL",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST",
    26: "IS|TR",
    27: "FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
    29: "BR|EG|PS|QA|UA",
    30: "JO|KW|MU",
    31: "MT|SC",
    32: "LC",
}
_IBAN = "|".join(
    rf"(?:{codes})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, codes in _IBAN_COUNTRIES.items()
)

# Month names by language.
_ENGLISH_MONTHS = "January February March April May June July August September October November December".split()
_GERMAN_MONTHS = "Januar Februar März April Mai Juni Juli August September Oktober November Dezember".split()
_FRENCH_MONTHS = "janvier février mars avril mai juin juillet août septembre octobre novembre décembre".split()
_SPANISH_MONTHS = "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre".split()
_ABBREVIATED_MONTHS = [name[:3] for name in _ENGLISH_MONTHS]

_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
_DATE_FIELDS = {
    "year": r"(?P<year>(?:19|20)\d\d)",
    "month": "(?P<month>1[0-2]|0?[1-9])",
    "day": r"(?P<day>\d\d?)",
    "th": "(?P<th>st|nd|rd|th)?",
    "er": "(?P<er>er|)",
}
# Supported date formats and their month names. The first matching format takes precedence.
_DATE_LAYOUTS = [
    ("{year}-{month}-{day}", []),
    ("{year}/{month}/{day}", []),
    (r"{year}\.{month}\.{day}", []),
    ("{month}/{day}/{year}", []),
    ("{day}-{month}-{year}", []),
    ("{day}/{month}/{year}", []),
    (r"{day}\.{month}\.{year}", []),
    ("{day}{th} (?:of )?{name},? {year}", _ENGLISH_MONTHS),
    ("{name} {day}{th},? {year}", _ENGLISH_MONTHS),
    (r"{day}{th}[ -]{name}\.?[ -]{year}", _ABBREVIATED_MONTHS),
    (r"{name}\.? {day}{th},? {year}", _ABBREVIATED_MONTHS),
    (r"{day}\. {name} {year}", _GERMAN_MONTHS),
    ("{day}{er} {name} {year}", _FRENCH_MONTHS),
    ("{day} de {name} del? {year}", _SPANISH_MONTHS),
]
_DATE_PATTERNS = [
    (
        re.compile(
            layout.format(**_DATE_FIELDS, name=f"(?P<name>{'|'.join(month_names)})")
        ),
        month_names,
    )
    for layout, month_names in _DATE_LAYOUTS
]
_DATE = "|".join(
    re.sub(r"\?P<\w+>", "?:", regex.pattern) for regex, _ in _DATE_PATTERNS
)


def _permute_symbols(
    symbols: Sequence[str],
    cipher: Feistel,
    tweak: str,
    alphabets: Sequence[Sequence[str]] = _ALPHANUMERIC,
    allowed: Callable[[str], object] = bool,
) -> str:
    """Permute the symbols as a mixed-radix number, keeping each in its alphabet. Symbols in no alphabet are unchanged."""
    domains = [
        next((alphabet for alphabet in alphabets if symbol in alphabet), [symbol])
        for symbol in symbols
    ]
    value = 0
    for symbol, alphabet in zip(reversed(symbols), reversed(domains), strict=True):
        value = value * len(alphabet) + alphabet.index(symbol)

    def decode(number: int) -> str:
        decoded = []
        for alphabet in domains:
            number, digit = divmod(number, len(alphabet))
            decoded.append(alphabet[digit])
        return "".join(decoded)

    return decode(
        cipher.permute(
            value,
            math.prod(map(len, domains)),
            tweak,
            lambda number: allowed(decode(number)),
        )
    )


def _luhn_digit(payload: str) -> str:
    digits = [int(digit) for digit in reversed(payload) if digit.isdigit()]
    return str(
        -(sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(digits[1::2]))
        % 10
    )


def _pseudonymize_card(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize a card number, preserving the leading network digit and recomputing the Luhn check digit."""
    if _luhn_digit(value[:-1]) != value[-1]:
        return None
    payload = value[0] + _permute_symbols(value[1:-1], cipher, f"card {value[0]}")
    return payload + _luhn_digit(payload)


def _pseudonymize_iban(value: str, cipher: Feistel) -> str | None:
    def build_iban(account: str) -> str:
        number = int(
            "".join(
                str(int(symbol, 36)) for symbol in account.replace(" ", "") + value[:2]
            )
        )
        return f"{value[:2]}{98 - number * 100 % 97:02}{account}"

    return (
        build_iban(_permute_symbols(value[4:], cipher, f"iban {value[:2]}"))
        if build_iban(value[4:]) == value
        else None
    )


def _pseudonymize_ssn(value: str, cipher: Feistel) -> str | None:
    is_valid_ssn = re.compile("(?!000|666|9)...-(?!00)..-(?!0000)").match
    return (
        _permute_symbols(value, cipher, "ssn", allowed=is_valid_ssn)
        if is_valid_ssn(value)
        else None
    )


def _pseudonymize_phone(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize a phone number, preserving the country prefix (one digit in zones 1 and 7, otherwise two)."""
    if not 8 <= sum(map(str.isdigit, value)) <= 15:
        return None
    prefix_end = re.match(r"\+[17]|\+\d\D*\d|1(?=\D)|", value).end()
    return value[:prefix_end] + _permute_symbols(value[prefix_end:], cipher, "phone")


def _pseudonymize_ipv4(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize an IPv4 address, preserving the number of digits in each octet."""
    if not all(octet in _OCTETS_BY_WIDTH[len(octet) - 1] for octet in value.split(".")):
        return None
    return _permute_symbols(re.split(r"(\.)", value), cipher, "ipv4", _OCTETS_BY_WIDTH)


def _pseudonymize_ipv6(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize an IPv6 address, preserving the first group and all zeros so compressed and full forms match."""
    try:
        ipaddress.IPv6Address(value)
    except ValueError:
        return None
    return value[:4] + _permute_symbols(
        value[4:], cipher, "ipv6", ("123456789", *_HEXADECIMAL[1:])
    )


def _pseudonymize_mac(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize a MAC address. Six dash-separated decimal numbers are treated as a list and skipped."""
    return (
        None
        if value.replace("-", "").isdigit()
        else _permute_symbols(value, cipher, "mac", _HEXADECIMAL)
    )


def _pseudonymize_date(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize a date. Days 1-12 map to days 1-12, so the result parses with the same day/month order."""
    match, month_names = next(
        (match, names)
        for regex, names in _DATE_PATTERNS
        if (match := regex.fullmatch(value))
    )
    month = month_names.index(match["name"]) + 1 if month_names else int(match["month"])
    try:
        original = date(int(match["year"]), month, int(match["day"]))
    except ValueError:
        return None

    def in_same_day_range(index: int) -> bool:
        return (date.fromordinal(_DATE_ORDINALS[index]).day > 12) == (original.day > 12)

    new_date = date.fromordinal(
        _DATE_ORDINALS[
            cipher.permute(
                _DATE_ORDINALS.index(original.toordinal()),
                len(_DATE_ORDINALS),
                "date",
                in_same_day_range,
            )
        ]
    )
    return _format_date_like(match, month_names, new_date)


def _format_date_like(
    match: re.Match, month_names: Sequence[str], new_date: date
) -> str:
    is_padded = (
        match["day"].startswith("0")
        if month_names
        else len(match["day"] + match["month"]) == 4
    )
    width = 2 if is_padded else 1
    fields = {
        "year": str(new_date.year),
        "month": str(new_date.month).zfill(width),
        "day": str(new_date.day).zfill(width),
        "name": month_names[new_date.month - 1] if month_names else "",
        "th": {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}.get(
            new_date.day, "th"
        ),
        "er": "er" if new_date.day == 1 else "",
    }
    formatted = match.string
    for field in sorted(match.groupdict(), key=match.start, reverse=True):
        if match[field] is not None:
            formatted = (
                formatted[: match.start(field)]
                + fields[field]
                + formatted[match.end(field) :]
            )
    return formatted


def _pseudonymize_email(value: str, cipher: Feistel) -> str:
    """Pseudonymize an email address, preserving the top-level domain."""
    address, dot, tld = value.rpartition(".")
    return _permute_symbols(address, cipher, "email", _EMAIL_ALPHABETS) + dot + tld


def _pseudonymize_access_key(value: str, cipher: Feistel) -> str:
    """Pseudonymize an access key, preserving the four-character issuer prefix."""
    return value[:4] + _permute_symbols(
        value[4:], cipher, "key", _BASE32 if value[0] == "A" else _ALPHANUMERIC
    )


def _pseudonymize_secret(value: str, cipher: Feistel) -> str | None:
    """Pseudonymize a secret. Values with no digits are treated as words or code identifiers and skipped."""
    if not any(map(str.isdigit, value)):
        return None
    is_hexadecimal = set(string.hexdigits).issuperset
    if is_hexadecimal(value):
        return _permute_symbols(value, cipher, "secret", _HEXADECIMAL)
    return _permute_symbols(
        value, cipher, "secret", allowed=lambda candidate: not is_hexadecimal(candidate)
    )


# Pseudonymizer and regex for each PII type, in order of precedence. The first capture group is the value.
_PATTERNS = {
    "email": (
        _pseudonymize_email,
        rf"((?u:[\w.%+-]){{1,64}}+@(?:{_DOMAIN_LABEL}\.){{1,8}}[A-Za-z]{{2,24}})",
    ),
    "access_key": (
        _pseudonymize_access_key,
        r"(A[KS]IA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36})",
    ),
    "secret": (
        _pseudonymize_secret,
        r"""(?i:passw(?:or)?d|secret|token|api[_-]?key)["']? ?[=:] ?["']?([\w+/=-]{6,512})""",
    ),
    "iban": (
        _pseudonymize_iban,
        rf"\b({_IBAN}|[A-Z]{{2}}\d\d(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?)\b",
    ),
    "ipv6": (
        _pseudonymize_ipv6,
        rf"\b((?:[23]{_HEX}|[Ff][C-Ec-e]){_HEX}{{2}}(?:::?{_HEX}{{1,4}}){{1,7}}(?:::)?)(?!:?\w|\.\d)",
    ),
    "mac": (
        _pseudonymize_mac,
        rf"\b(?<!\b{_HEX}{{2}}[:-])({_HEX}{{2}}([:-])(?:{_HEX}{{2}}\2){{4}}{_HEX}{{2}})(?![:-]?\w)",
    ),
    "card": (
        _pseudonymize_card,
        rf"(?<!\d)(?<!\d\.)(?!{_LONG_E164_NUMBER})"
        r"(\d{4}(?:\d{9,15}|([ -])(?:\d{4}\2\d{4}\2\d{4}|\d{6}\2\d{4,5})))(?!\d)",
    ),
    "phone": (
        _pseudonymize_phone,
        r"((?:\+1[ .-]?|(?<!\d)(?:1[ .-])?)(?:\(\d{3}\) ?|\d{3}[.-]|(?<=\+1 )\d{3} )\d{3}[ .-]\d{4}"
        r"|(?<![\w+])\+[1-9](?:\)?[ -]?\(?\d){7,14})(?!\d)",
    ),
    "ssn": (_pseudonymize_ssn, r"(?<![\d-])(\d{3}-\d\d-\d{4})(?!-?\d)"),
    "ipv4": (_pseudonymize_ipv4, r"(?<!\d)(?<!\d\.)(\d{1,3}(?:\.\d{1,3}){3})(?!\.?\d)"),
    "date": (_pseudonymize_date, rf"(?<!\d)(?=[0-9A-Z])({_DATE})(?!\d)"),
}
PII_TYPES = {
    pii_type: (pseudonymize, re.compile(pattern, re.ASCII))
    for pii_type, (pseudonymize, pattern) in _PATTERNS.items()
}
