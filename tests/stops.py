"""Fault injection helpers that simulate a process crash at a chosen write."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

from marketlake.storage.tiers import Tier


class Stopped(Exception):
    pass


@contextmanager
def stop_at_write(number: int, rows_written: int = 0) -> Iterator[None]:
    """Raise :class:`Stopped` on write ``number`` (1-based, across all tables) and all later writes.

    A failing insert commits ``rows_written`` of its rows before raising.
    """
    original_insert, original_drop_partitions = Tier.insert, Tier.drop_partitions
    write_count = 0

    def should_fail() -> bool:
        nonlocal write_count
        write_count += 1
        return write_count >= number

    def faulty_insert(tier, rows, **options):
        if not should_fail():
            return original_insert(tier, rows, **options)
        if rows_written:
            original_insert(tier, rows.limit(rows_written), **options)
        raise Stopped

    def faulty_drop(tier, values):
        if values and should_fail():
            raise Stopped
        return original_drop_partitions(tier, values)

    with patch.multiple(Tier, insert=faulty_insert, drop_partitions=faulty_drop):
        yield
