"""Document fingerprints that can be subtracted to find differing paragraphs, using only built-in expressions.

A fingerprint is an invertible Bloom lookup table (IBLT) of a text's paragraph digests, as in Eppstein et al., "What's
the Difference? Efficient Set Reconciliation without Prior Context" (2011). Each digest is inserted into one cell in
each of three rows. Subtracting two tables cancels the shared digests. The difference is decoded by peeling: a pure
cell holds exactly one digest, and removing that digest from its other cells can make those pure in turn. Tables are
sparse, so the cost scales with the number of paragraphs rather than the table width. All computation is row-local.

A paragraph is a line that is non-empty after trimming whitespace. A text is treated as a set of paragraphs, so order
and duplicates are ignored, and a null, empty or blank text has no paragraphs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.llm.expressions import (
    index_range,
    let,
    lines,
    empty_if_null,
    strip_whitespace,
)

# Cells per IBLT row. This width can decode a difference of up to about 30 paragraphs.
DEFAULT_TABLE_WIDTH = 16
ROWS = 3

# Each retry quadruples the width. The final retry has more cells than a text can have characters.
_GROWTH_BITS = 2
_MAX_RETRIES = 16

_DIGESTS_SCHEMA = "array<bigint>"
_CELLS_SCHEMA = "array<struct<place: bigint, count: int, digests: bigint, checks: int>>"


def fingerprint(text: Column, width: int = DEFAULT_TABLE_WIDTH) -> Column:
    """Serialize a text's IBLT to a string of bounded length. Equal texts have equal fingerprints."""
    return _serialize_cells(_table(paragraph_digests(text), F.lit(width)), width)


def paragraph_digests(text: Column) -> Column:
    """Return the 64-bit xxhash of each distinct paragraph."""
    paragraphs = F.array_remove(
        F.transform(lines(text), lambda line: strip_whitespace(line)), ""
    )
    return F.array_distinct(
        F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
    )


def diff_fingerprints(
    old: Column, new: Column, width: int = DEFAULT_TABLE_WIDTH
) -> Column:
    """Decode the ``removed`` and ``added`` digests from two fingerprints, or return null if too many differ.

    A null fingerprint is treated as the fingerprint of an empty text.
    """
    return _peel_difference(
        _subtract_cells(_deserialize_cells(old), _deserialize_cells(new)), F.lit(width)
    )


def compare_texts(old: Column, new: Column, width: int = DEFAULT_TABLE_WIDTH) -> Column:
    """Diff two texts, retrying with wider tables until the difference can be decoded.

    Returns a struct with the sorted ``removed`` and ``added`` digests, the ``width`` at which decoding succeeded,
    and ``likeness``: the Jaccard similarity of the paragraph sets, or 1 if both are empty.
    """

    def try_decode(digests: Column, result: Column, retry: Column) -> Column:
        retry_width = F.call_function(
            "shiftleft", F.lit(width).cast("bigint"), retry * _GROWTH_BITS
        )
        changes = _peel_difference(
            _subtract_cells(
                _table(digests[0], retry_width), _table(digests[1], retry_width)
            ),
            retry_width,
        )
        return F.when(
            result["changes"].isNull(),
            _named_struct(changes=changes, width=retry_width),
        ).otherwise(result)

    def summarize(n_old: Column, result: Column) -> Column:
        removed = result["changes"]["removed"]
        added = result["changes"]["added"]
        similarity = F.coalesce(
            F.try_divide(n_old - F.size(removed), n_old + F.size(added)), F.lit(1.0)
        )
        return _named_struct(
            removed=removed, added=added, width=result["width"], likeness=similarity
        )

    initial_result = F.lit(None).cast(
        f"struct<changes: struct<removed: {_DIGESTS_SCHEMA}, added: {_DIGESTS_SCHEMA}>, width: bigint>"
    )
    return let(
        F.array(paragraph_digests(old), paragraph_digests(new)),
        lambda digests: F.aggregate(
            index_range(F.lit(_MAX_RETRIES + 1)),
            initial_result,
            lambda result, retry: try_decode(digests, result, retry),
            lambda result: summarize(F.size(digests[0]), result),
        ),
    )


def compare_versions(
    versions: DataFrame,
    old: str = "old_text",
    new: str = "new_text",
    width: int = DEFAULT_TABLE_WIDTH,
) -> DataFrame:
    """Add ``old_fingerprint``, ``new_fingerprint`` and the ``difference`` computed by ``compare_texts``.

    Each row is processed independently and other columns are ignored. Existing columns with these names are replaced.
    """
    return versions.withColumns(
        {
            "old_fingerprint": fingerprint(versions[old], width),
            "new_fingerprint": fingerprint(versions[new], width),
            "difference": compare_texts(versions[old], versions[new], width),
        }
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _build_cell_entries(digests: Column, count: int, width: Column) -> Column:
    """Build the cell entries that insert the digests, or delete them if ``count`` is -1."""

    def build_entry(digest: Column, row: int) -> Column:
        cell_index = row * width + F.pmod(F.xxhash64(digest, F.lit(row)), width)
        return _named_struct(
            place=cell_index, count=F.lit(count), digests=digest, checks=F.hash(digest)
        )

    return F.flatten(
        F.transform(
            digests,
            lambda digest: F.array(*[build_entry(digest, row) for row in range(ROWS)]),
        )
    )


def _table(digests: Column, width: Column) -> Column:
    return _sum_cell_entries(_build_cell_entries(digests, 1, width))


def _subtract_cells(left: Column, right: Column) -> Column:
    return _sum_cell_entries(
        F.concat(
            left,
            F.transform(right, lambda cell: cell.withField("count", -cell["count"])),
        )
    )


def _sum_cell_entries(entries: Column) -> Column:
    """Aggregate entries by cell index and drop the resulting empty cells."""

    def merge_entry(cell: Column, entry: Column) -> Column:
        return _named_struct(
            place=entry["place"],
            count=cell["count"] + entry["count"],
            digests=cell["digests"].bitwiseXOR(entry["digests"]),
            checks=cell["checks"].bitwiseXOR(entry["checks"]),
        )

    def sum_groups(ordered: Column, bounds: Column) -> Column:
        def sum_group(group: Column) -> Column:
            rest = F.slice(
                ordered, bounds[group] + 2, bounds[group + 1] - bounds[group] - 1
            )
            return F.aggregate(rest, ordered[bounds[group]], merge_entry)

        return F.transform(index_range(F.size(bounds) - 1), sum_group)

    def aggregate_cells(ordered: Column) -> Column:
        starts = F.filter(
            index_range(F.size(ordered)),
            lambda i: (i == 0) | (ordered[i].place != ordered[i - 1].place),
        )
        return let(
            F.array_append(starts, F.size(ordered)),
            lambda bounds: sum_groups(ordered, bounds),
        )

    totals = let(F.sort_array(entries.cast(_CELLS_SCHEMA)), aggregate_cells)
    return F.filter(
        totals,
        lambda cell: (cell["digests"] != 0)
        | (cell["count"] != 0)
        | (cell["checks"] != 0),
    )


def _peel_difference(difference: Column, width: Column) -> Column:
    """Decode an IBLT difference into ``removed`` and ``added`` digests, or return null if peeling stalls."""

    def get_pure_digests(cells: Column, count: int) -> Column:
        pure = F.filter(
            cells,
            lambda cell: (cell["count"] == count)
            & (cell["checks"] == F.hash(cell["digests"])),
        )
        return F.array_distinct(pure["digests"])

    def remove_digests(state: Column, decoded: Column) -> Column:
        cells = _sum_cell_entries(
            F.concat(
                state["cells"],
                _build_cell_entries(decoded[0], -1, width),
                _build_cell_entries(decoded[1], 1, width),
            )
        )
        changes = {
            "removed": F.concat(state["removed"], decoded[0]),
            "added": F.concat(state["added"], decoded[1]),
        }
        return F.when(
            F.size(decoded[0]) + F.size(decoded[1]) > 0,
            _named_struct(cells=cells, **changes),
        )

    def peel_step(state: Column, _: Column) -> Column:
        decoded = F.array(
            get_pure_digests(state["cells"], 1), get_pure_digests(state["cells"], -1)
        )
        return F.when(
            F.size(state["cells"]) > 0,
            let(decoded, lambda digests: remove_digests(state, digests)),
        ).otherwise(state)

    def finalize(state: Column) -> Column:
        # A checksum collision in an impure cell yields a spurious digest that ends up on both sides, so exclude it.
        sides = (state["removed"], state["added"])
        removed, added = (
            F.sort_array(F.array_except(*operands)) for operands in (sides, sides[::-1])
        )
        return F.when(
            F.size(state["cells"]) == 0, _named_struct(removed=removed, added=added)
        )

    # Every successful step permanently empties a cell, so one step per cell is enough.
    empty = F.array().cast(_DIGESTS_SCHEMA)
    return let(
        difference.cast(_CELLS_SCHEMA),
        lambda cells: F.aggregate(
            cells,
            _named_struct(cells=cells, removed=empty, added=empty),
            peel_step,
            finalize,
        ),
    )


def _serialize_cells(cells: Column, width: int) -> Column:
    """Serialize the width, followed by the four fields of each non-empty cell."""
    encoded = F.transform(
        cells,
        lambda cell: F.concat_ws(
            ",", cell.place, cell["count"], cell.digests, cell.checks
        ),
    )
    return F.concat_ws(";", F.lit(str(width)), encoded)


def _deserialize_cells(serialized: Column) -> Column:
    def parse_cell(fields: Column) -> Column:
        return _named_struct(
            place=fields[0], count=fields[1], digests=fields[2], checks=fields[3]
        )

    cells = F.regexp_extract_all(empty_if_null(serialized), F.lit(";([^;]+)"))
    return F.transform(
        cells, lambda encoded: let(F.split(encoded, ","), parse_cell)
    ).cast(_CELLS_SCHEMA)
