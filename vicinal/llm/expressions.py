"""Column expressions shared by the corpus operators."""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Common second-level labels under country-code TLDs, as in co.uk.
_SECOND_LEVEL_LABELS = "ac|co|com|edu|gov|net|org"


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping it so that dots are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str | None) -> Column:
    """Return a column as valid UTF-8, or an empty string if it is null or ``name`` is None."""
    if name is None:
        return F.lit("")
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def text_digest(text: Column) -> Column:
    """Return a 16-byte hash of the text. An 8-byte hash would collide across billions of texts."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def uniform(*values: Column | str) -> Column:
    """Hash the values to a pseudorandom number in [0, 1) that is deterministic across retries."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / float(1 << 53)


def sampling_threshold(sample_key: Column, sample_size: int) -> Column:
    """Aggregate to a cutoff that selects about ``sample_size`` distinct keys, and at least one."""
    return F.greatest(
        F.try_divide(F.lit(sample_size), F.approx_count_distinct(sample_key)),
        F.min(sample_key),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, even if ``body`` uses it in a higher-order function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative integers in O(n log n) by stride doubling."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(array: Column) -> Column:
        last_step = F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), array, scan_step)

    return let(values, scan)


def mapped(
    key: Column, mapping: Mapping[str, str | float], default: str | float | None
) -> Column:
    """Look up ``key`` in a small mapping, falling back to ``default``."""
    if not mapping:
        return F.lit(default)
    lookup_map = F.create_map(
        *(F.lit(item) for pair in mapping.items() for item in pair)
    )
    return F.coalesce(F.try_element_at(lookup_map, key), F.lit(default))


def extract_host(url: Column) -> Column:
    """Extract the lowercase host of a URL or hostname, without userinfo, port or leading ``www.``."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
    return F.rtrim(F.regexp_extract(F.lower(F.trim(url)), pattern, 1), F.lit("."))


def extract_registered_domain(
    host: Column, public_suffixes: Collection[str] = ()
) -> Column:
    """Extract a host's registered domain: its last two labels, or three for suffixes like co.uk.

    If the host matches any of ``public_suffixes``, such as ``github.io``, the result is the longest
    matching suffix plus one more label. IPv4 addresses are returned unchanged.
    """

    def last_labels(n_labels: int) -> Column:
        return F.substring_index(host, ".", -n_labels)

    has_second_level_suffix = host.rlike(rf"\.(?:{_SECOND_LEVEL_LABELS})\.[a-z]{{2}}$")
    domain = F.when(has_second_level_suffix, last_labels(3)).otherwise(last_labels(2))
    for n_labels in sorted({suffix.count(".") + 1 for suffix in public_suffixes}):
        domain = F.when(
            last_labels(n_labels).isin(*public_suffixes), last_labels(n_labels + 1)
        ).otherwise(domain)
    return F.when(host.rlike(r"^[0-9.]+$"), host).otherwise(domain)


def extract_tld(host: Column) -> Column:
    """Extract a host's top-level domain, or an empty string if the host has no dots."""
    return F.when(host.contains("."), F.substring_index(host, ".", -1)).otherwise("")
