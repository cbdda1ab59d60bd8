"""PII entity types, with their detection patterns and surrogate generators.

An entity is a kind and a *value*: a mention with normalized spacing, case and digit script. All
mentions of a value map to the same surrogate, which is then formatted to match each mention.
"""

import hmac
import ipaddress
import string
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from random import Random

import regex

GIVEN_NAME = "given_name"
FAMILY_NAME = "family_name"

# Common given names, by script and usual gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): "Alice Anna Carmen Claire Elena Elizabeth Emily Emma Greta Hannah Ingrid "
    "Isabel Jane Jennifer Julia Laura Linda Lucía Maria Marie Mary Olivia Sarah Sophie Susan",
    (
        "latin",
        "male",
    ): "Andreas Carlos Charles Daniel David Diego François George Hans Henry James "
    "Javier John José Juan Klaus Louis Michael Paul Peter Pierre Richard Robert Thomas William",
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Павел Сергей",
    ("greek", "female"): "Αγγελική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία",
    ("greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος",
}
# Honorifics that precede a name.
TITLES = "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sra".split()
# Family-name suffixes that indicate gender and are therefore preserved in the surrogate.
GENDERED_ENDING = regex.compile(
    r"(?<=.)(dóttir|ová|ska|ski|son|[ое]ва?|ина?|ская|ский|[αηο]ς|ου)$"
)
# Vowel and consonant classes per script. A letter's replacement is drawn from the same class.
LETTER_CLASSES = (
    *("aeiou", "àáâäèéêíîóôöúü", "bcdfghjklmnpqrstvwxyz"),
    *("аеиоуыэюя", "бвгджзклмнпрстфхцчшщ"),
    *("αεηιουω", "άέήίόύώ", "βγδζθκλμνξπρστφχψ"),
)
# Provider-specific access key prefixes.
KEY_PREFIX = r"AKIA|ASIA|gh[pousr]_|sk-|xox[abp]-"

_SECRET_LABEL_PATTERN = r"(?i:password|passwd|secret|token|api[_-]?key)[\"']? ?[=:]"
_GIVEN_NAME_ALTERNATIVES = {
    name: group.lower().split()
    for group in GIVEN_NAMES.values()
    for name in group.lower().split()
}
_GIVEN_NAME_PATTERN = "|".join(name.title() for name in _GIVEN_NAME_ALTERNATIVES)
_TITLE_PATTERN = rf"(?:{'|'.join(TITLES)})\.?"
_CAPITALISED_PATTERN = r"\p{Lu}\p{Ll}+(?:-?\p{Lu}\p{Ll}+)?"
_FULL_NAME_PATTERN = regex.compile(
    rf"\b(?:{_TITLE_PATTERN} \K{_CAPITALISED_PATTERN}(?: {_CAPITALISED_PATTERN})?|(?:(?:{_GIVEN_NAME_PATTERN}) ){{1,2}}{_CAPITALISED_PATTERN})\b"
)
_NAME_WORD_PATTERN = regex.compile(r"\b\p{Lu}\p{L}+(?:-\p{Lu}\p{L}+)?\b")
NAME_HINT = rf"(?:{_TITLE_PATTERN}|{_GIVEN_NAME_PATTERN}) \p{{Lu}}"


@dataclass(frozen=True)
class EntityType:
    """Detection and surrogate generation rules for one type of PII.

    ``hint`` is an RE2 prefilter that matches every text that ``pattern`` matches. ``invent``
    generates a surrogate in the format of a given value, optionally with extra characters.
    ``spacing`` lists the separator characters used only for formatting.
    """

    hint: str
    pattern: "regex.Pattern"
    invent: Callable[[str, Random, int], str]
    is_valid: Callable[[str], bool] = bool
    spacing: str = ""
    cased: bool = False


def _randomize_chars(
    text: str, random: Random, char_classes: tuple[str, ...] = LETTER_CLASSES
) -> str:
    """Replace each digit and letter with a random one of the same class, script and case."""

    def randomize_char(char: str) -> str:
        if not char.isalnum():
            return char
        char_class = next(
            (c for c in (string.digits, *char_classes) if char.lower() in c), None
        )
        replacement = random.choice(char_class or _same_script_letters(char))
        return replacement.upper() if char.isupper() else replacement

    return "".join(map(randomize_char, text))


def _same_script_letters(char: str) -> list[str]:
    def classify(letter: str) -> tuple[str, str]:
        return unicodedata.name(letter, "").partition(" ")[0], unicodedata.category(
            letter
        )

    block_start = ord(char) // 128 * 128
    return [
        c
        for c in map(chr, range(block_start, block_start + 128))
        if classify(c) == classify(char)
    ]


def _generate_secret(value: str, random: Random, extra: int) -> str:
    prefix = regex.match(f"(?:{KEY_PREFIX})?", value)[0]
    letters = (
        "abcdef" if set(value) <= set(string.hexdigits) else string.ascii_lowercase
    )
    return prefix + _randomize_chars(
        value[len(prefix) :] + "0" * extra, random, (letters,)
    )


def _generate_email(value: str, random: Random, extra: int) -> str:
    address, dot, tld = value.rpartition(".")
    return _randomize_chars("b" * extra + address, random) + dot + tld


def _generate_number(value: str, random: Random, extra: int) -> str:
    return _randomize_chars(value + "0" * extra, random, ("abcdef",))


def _generate_phone(value: str, random: Random, extra: int) -> str:
    prefix = regex.match(r"\+(?:[17]|\d\d)|[01]?", value)[0]
    first_digit = random.choice("23456789")
    return (
        prefix + first_digit + _generate_number(value[len(prefix) + 1 :], random, extra)
    )


def _generate_ipv4(value: str, random: Random, extra: int) -> str:
    range_by_width = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
    octet_ranges = (
        range(1, 255) if extra else range_by_width[len(octet)]
        for octet in value.split(".")
    )
    return ".".join(str(random.choice(octet_range)) for octet_range in octet_ranges)


def _luhn_remainder(digits: str) -> int:
    weighted_digits = (int(digit) << i % 2 for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(number, 10)) for number in weighted_digits) % 10


def _generate_card_number(value: str, random: Random, extra: int) -> str:
    payload = value[0] + _generate_number(value[1:-1], random, extra)
    return payload + str(-_luhn_remainder(payload + "0") % 10)


def _iban_remainder(value: str) -> int:
    return int("".join(str(int(char, 36)) for char in value[4:] + value[:4])) % 97


def _generate_iban(value: str, random: Random, extra: int) -> str:
    country = value[:2]
    account = _randomize_chars(value[4:] + "0" * extra, random)
    return f"{country}{98 - _iban_remainder(f'{country}00{account}'):02}{account}"


def _is_ip_address(value: str) -> bool:
    try:
        return not ipaddress.ip_address(value).is_unspecified
    except ValueError:
        return False


# Structured entity types, most specific first. Spans matched by one are masked for later types.
ENTITY_TYPES = {
    "email": EntityType(
        "@",
        regex.compile(r"(?<![\w.%+-])[\w.%+-]++@(?:[\w-]+\.)+\p{L}{2,}"),
        _generate_email,
    ),
    "secret": EntityType(
        f"{KEY_PREFIX}|{_SECRET_LABEL_PATTERN}",
        regex.compile(
            rf"\b(?:{KEY_PREFIX})[A-Za-z0-9_-]{{16,}}"
            rf"|{_SECRET_LABEL_PATTERN} ?[\"']?\K(?=\p{{L}}*[^\p{{L}}\s\"',;.])[^\s\"',;]{{8,}}(?<!\.)"
        ),
        _generate_secret,
        cased=True,
    ),
    "iban": EntityType(
        "[A-Z]{2}[0-9]{2}",
        regex.compile(
            r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
        ),
        _generate_iban,
        lambda value: _iban_remainder(value) == 1,
        spacing=" ",
        cased=True,
    ),
    "card": EntityType(
        r"\p{Nd}{4}[ -]?\p{Nd}{4}",
        regex.compile(
            r"(?<!\+|\d[.-])\b(?:\d{13,19}|\d{4}([ -])(?:\d{4}\1\d{4}|\d{6})\1\d{4,5})\b"
        ),
        _generate_card_number,
        lambda value: value[0] in "23456" and not _luhn_remainder(value),
        spacing=" -",
    ),
    "ipv4": EntityType(
        r"[0-9]\.[0-9]+\.[0-9]",
        regex.compile(r"(?<!\d\.?)[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?\d)"),
        _generate_ipv4,
        _is_ip_address,
    ),
    "ipv6": EntityType(
        "[[:xdigit:]]{4}:[[:xdigit:]]*:",
        regex.compile(r"(?<![\w:])[0-9a-fA-F]{4}(?:::?[0-9a-fA-F]{1,4}){1,7}(?![\w:])"),
        lambda value, random, extra: _generate_number(value, random, 0),
        _is_ip_address,
    ),
    "national_id": EntityType(
        r"-\p{Nd}{2}-\p{Nd}{4}",
        regex.compile(r"(?<![\w+-])\d{3}-\d{2}-\d{4}(?![\w-])"),
        _generate_number,
        spacing="-",
    ),
    "phone": EntityType(
        r"\+\p{Nd}|\p{Nd}{3}[.-]\p{Nd}{4}",
        regex.compile(
            r"(?<!\d[.-]?)(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}"
            r"|\+\d(?:[ .-]?\(?\d(?:\)(?= ?\d))?){7,14})(?!\d)"
        ),
        _generate_phone,
        spacing=" .-()",
    ),
}


def find_mentions(
    text: str, kinds: list[str], names: bool
) -> list[tuple[int, int, str, str]]:
    """Return the sorted, non-overlapping mentions in ``text`` as ``(start, end, kind, value)``."""
    mentions = []
    for kind in kinds:
        masked_parts, last_end, position = [], 0, 0
        while match := ENTITY_TYPES[kind].pattern.search(text, position):
            value = _normalize_mention(match[0], ENTITY_TYPES[kind])
            position = match.start() + 1
            digit_scripts = {
                ord(char) - int(char) for char in match[0] if char.isdecimal()
            }
            if ENTITY_TYPES[kind].is_valid(value) and not (
                ENTITY_TYPES[kind].spacing and len(digit_scripts) > 1
            ):
                mentions.append((*match.span(), kind, value))
                masked_parts += [text[last_end : match.start()], "\n" * len(match[0])]
                last_end = position = match.end()
        text = "".join([*masked_parts, text[last_end:]])
    return sorted([*mentions, *(_find_name_mentions(text) if names else ())])


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a deterministic surrogate that can only be reproduced with ``key``.

    Early attempts preserve the length; later ones add characters to resolve collisions in a small
    value space. A given name maps to the adjacent name of the same script and gender in an
    HMAC-ordered ring, regardless of ``attempt``.
    """
    if kind == GIVEN_NAME:
        ring = sorted(
            _GIVEN_NAME_ALTERNATIVES[value],
            key=lambda name: hmac.digest(key, name.encode(), "sha256"),
        )
        return ring[ring.index(value) - 1]
    random = Random(hmac.digest(key, f"{kind} {attempt} {value}".encode(), "sha256"))
    extra = max(attempt - 3, 0)
    if kind == FAMILY_NAME:
        stem = GENDERED_ENDING.sub("", value)
        return (
            _randomize_chars(stem + (stem * extra)[:extra], random) + value[len(stem) :]
        )
    return ENTITY_TYPES[kind].invent(value, random, extra)


def match_mention_format(mention: str, kind: str, surrogate: str) -> str:
    """Format ``surrogate`` with the spacing, case and digit script of the mention it replaces."""
    if kind not in ENTITY_TYPES:
        return surrogate.upper() if mention.isupper() else surrogate.title()
    surrogate_chars = iter(surrogate)
    output_chars = []
    for old_char in mention:
        new_char = (
            old_char
            if old_char in ENTITY_TYPES[kind].spacing
            else next(surrogate_chars, "")
        )
        if old_char.isdecimal() and new_char.isdecimal():
            new_char = chr(ord(old_char) - int(old_char) + int(new_char))
        output_chars.append(new_char.upper() if old_char.isupper() else new_char)
    return "".join([*output_chars, *surrogate_chars])


def _normalize_mention(mention: str, kind: EntityType) -> str:
    normalized = "".join(
        str(int(c)) if c.isdecimal() else c for c in mention if c not in kind.spacing
    )
    return normalized if kind.cased else normalized.lower()


def _find_name_mentions(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Yield each part of a full or titled name, including standalone mentions in the same text."""
    name_parts = {
        part
        for match in _FULL_NAME_PATTERN.finditer(text)
        for part in match[0].lower().split()
    }
    for word in _NAME_WORD_PATTERN.finditer(text) if name_parts else ():
        if (value := word[0].lower()) in name_parts:
            yield *word.span(), (
                GIVEN_NAME if value in _GIVEN_NAME_ALTERNATIVES else FAMILY_NAME
            ), value
