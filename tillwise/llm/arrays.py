"""Array expressions for per-row computations."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    ceil,
    concat,
    element_at,
    lit,
    sequence,
    size,
    sqrt,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark re-evaluates an expression at every reference, and once per element inside a lambda.
    Binding it to a lambda argument avoids this.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def array_lead(items: Column, default: Column) -> Column:
    """Shift the array left by one element, filling the last position with ``default``."""
    return F.slice(array_append(items, default), 2, size(items))


def scan(numbers: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Return the prefix scan of an integer array: 0, then the running result of ``merge``.

    Each append copies the array, so results are accumulated in blocks of about sqrt(n) elements.
    """

    def append_result(acc: Column, x: Column) -> Column:
        return array_append(acc, merge(element_at(acc, -1), x))

    def scan_in_blocks(items: Column) -> Column:
        block_size = ceil(sqrt(size(items) + 1)).cast("int")

        def append_block(acc: Column, block_no: Column) -> Column:
            block = F.slice(items, block_no * block_size + 1, block_size)
            results = aggregate(block, F.slice(acc, -1, 1), append_result)
            return concat(acc, F.slice(results, 2, block_size))

        return aggregate(sequence(lit(0), block_size - 1), array(lit(0)), append_block)

    return let(numbers, scan_in_blocks)
