"""Generate deterministic surrogates for PII values from a secret key.

All mentions of a value share a normalized identity, such as a lowercased address or a number's
digits. A surrogate is generated for the identity and then formatted to match each mention.
"""

import hmac
import random
import re
import string
import unicodedata

from dishworth.llm.names import ALPHABETS, GENDERED_ENDINGS, GIVEN_NAMES

# Add a character to the surrogate after this many collisions, so a format never runs out of values.
ATTEMPTS_PER_LENGTH = 12


def generate_surrogate(
    secret_key: bytes, kind: str, identity: str, attempt: int
) -> str:
    """Generate a surrogate that is itself a valid identity of the same kind."""
    if kind == "given_name":
        return _next_given_name(secret_key, identity)
    rng = random.Random(_hmac_digest(secret_key, f"{kind}\0{identity}\0{attempt}"))
    extra_chars = attempt // ATTEMPTS_PER_LENGTH
    match kind:
        case "surname":
            suffix = next(
                (ending for ending in GENDERED_ENDINGS if identity.endswith(ending)), ""
            )
            length = max(len(identity) - len(suffix), 3) + extra_chars
            alphabet = _alphabet(identity[0])
            return "".join(rng.choice(alphabet[i % 2]) for i in range(length)) + suffix
        case "email":
            local_part, _, host = identity.rpartition("@")
            domain, _, tld = host.rpartition(".")
            domain = _scramble(domain, random.Random(_hmac_digest(secret_key, domain)))
            return f"{_scramble(local_part + 'a' * extra_chars, rng)}@{domain}.{tld}"
        case "ipv4":
            widths = [
                rng.randint(1, 3) if extra_chars else len(octet)
                for octet in identity.split(".")
            ]
            ranges = {1: (1, 9), 2: (10, 99), 3: (100, 254 * max(extra_chars, 1))}
            return ".".join(str(rng.randint(*ranges[width])) for width in widths)
        case "ipv6":
            digits = string.hexdigits[1:16]
            return re.sub(
                "[^:]", lambda _: rng.choice(digits), identity + "0" * extra_chars
            )
        case "card":
            payload = identity[0] + _scramble(identity[1:-1] + "0" * extra_chars, rng)
            return payload + str(
                (_luhn_remainder(identity) - _luhn_remainder(payload + "0")) % 10
            )
        case "iban":
            country = identity[:2]
            account = _scramble(identity[4:] + "0" * extra_chars, rng)
            numeric_iban = int(
                "".join(str(int(char, 36)) for char in f"{account}{country}00")
            )
            return f"{country}{98 - numeric_iban % 97:02d}{account}"
    return _scramble(identity + "0" * extra_chars, rng)


def dress(kind: str, mention: str, surrogate: str) -> str:
    """Format the surrogate to match the mention's case and separators."""
    if kind in ("phone", "card", "ssn", "iban"):
        chars = list(mention)
        positions = [i for i, char in enumerate(chars) if char.isalnum()][
            -len(surrogate) :
        ]
        prefix_len = len(surrogate) - len(positions) + 1
        for position, chunk in zip(
            positions, [surrogate[:prefix_len], *surrogate[prefix_len:]]
        ):
            chars[position] = chunk.upper()
        return "".join(chars)
    if mention.isupper():
        return surrogate.upper()
    pairs = zip(surrogate, mention.ljust(len(surrogate)))
    return "".join(new.upper() if old.isupper() else new for new, old in pairs)


def _hmac_digest(secret_key: bytes, message: str) -> bytes:
    return hmac.digest(secret_key, message.encode(), "sha256")


def _next_given_name(secret_key: bytes, name: str) -> str:
    """Map names one-to-one within a script and gender, using a keyed cyclic permutation."""
    names = next(names for names in GIVEN_NAMES.values() if name in names)
    cycle = sorted(names, key=lambda candidate: _hmac_digest(secret_key, candidate))
    return cycle[cycle.index(name) - 1]


def _alphabet(letter: str) -> tuple[str, str]:
    """Return the script's consonants and vowels, falling back to letters at nearby code points."""
    script = unicodedata.name(letter, "LATIN").split()[0]
    if script in ALPHABETS:
        return ALPHABETS[script]
    range_start = ord(letter) - ord(letter) % 64
    nearby_letters = "".join(
        filter(str.isalpha, map(chr, range(range_start, range_start + 64)))
    )
    return nearby_letters, nearby_letters


def _scramble(value: str, rng: random.Random) -> str:
    """Randomize each digit, vowel and consonant within its class, preserving other characters."""

    def replace_char(char: str) -> str:
        if char.isalpha():
            consonants, vowels = _alphabet(char)
            return rng.choice(vowels if char in vowels else consonants)
        return rng.choice(string.digits) if char.isdigit() else char

    return "".join(map(replace_char, value))


def _luhn_remainder(digits: str) -> int:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10
