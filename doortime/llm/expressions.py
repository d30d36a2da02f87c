"""String and array SQL expressions shared by the corpus operators."""

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: str) -> str:
    """Split ``text`` into words; null yields an empty array."""
    return f"regexp_extract_all(coalesce({text}, ''), r'{WORD_PATTERN}', 0)"


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` in ``body``. ``value`` is evaluated once, regardless of optimizer rewrites."""
    return f"transform(array({value}), {name} -> {body})[0]"


def indices(count: str) -> str:
    """Return the array from 0 to ``count`` - 1, or an empty array if ``count`` is not positive."""
    return f"IF({count} > 0, sequence(0, {count} - 1), array())"


def shingle_hashes(word_array: str, length: int) -> str:
    """Return the 64-bit hash of each ``length``-word shingle, in order. ``word_array`` must be bound by ``let``."""
    shingle_words = ", ".join(
        f"{word_array}[_start + {offset}]" for offset in range(length)
    )
    return f"transform({indices(f'size({word_array}) - {length - 1}')}, _start -> xxhash64({shingle_words}))"


def total(array: str, zero: str = "0L") -> str:
    return f"aggregate({array}, {zero}, (_sum, _term) -> _sum + _term)"


def hash_range_bucket(hash_value: str, n_buckets: int | str) -> str:
    """Map a 64-bit hash to one of ``n_buckets`` equal-width ranges; the bucket index is monotonic in the hash."""
    return f"shiftright((shiftright({hash_value}, 32) + {2**31}L) * {n_buckets}, 32)"


def hex64(number: str) -> str:
    """Format a 64-bit integer as 16 lowercase hexadecimal digits."""
    return f"lower(lpad(hex({number}), 16, '0'))"
