"""Checksum and format validators that reject false-positive account numbers and addresses."""

import ipaddress
import re


def extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def is_card_number(text: str) -> bool:
    """Check for 12 to 19 digits with a valid Luhn checksum."""
    digits = extract_digits(text)[::-1]
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[1::2])
    return (sum(map(int, digits[::2])) + sum(doubled)) % 10 == 0


def is_iban(text: str) -> bool:
    """Check for 15 to 34 characters with a valid IBAN mod-97 checksum."""
    compact = text.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def is_routing_number(text: str) -> bool:
    """Check the ABA checksum: nine digits weighted 3, 7, 1 must sum to a positive multiple of 10."""
    total = sum(int(digit) * weight for digit, weight in zip(text, (3, 7, 1) * 3))
    return total > 0 and total % 10 == 0


def is_social_security_number(text: str) -> bool:
    """Check that the area, group and serial numbers are within the valid SSN ranges."""
    digits = extract_digits(text)
    area = int(digits[:3])
    group = int(digits[3:5])
    serial = int(digits[5:])
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def is_phone_number(text: str) -> bool:
    return 9 <= len(extract_digits(text)) <= 15


def is_ipv4(text: str) -> bool:
    """Check that every octet is at most 255, ignoring leading zeros."""
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_ipv6(text: str) -> bool:
    try:
        ipaddress.IPv6Address(text)
    except ValueError:
        return False
    return len(re.findall("[^:]+", text)) >= 3


def mixes_letters_and_digits(text: str) -> bool:
    return (
        len(set(text)) >= 8
        and any(map(str.isdigit, text))
        and any(map(str.isalpha, text))
    )
