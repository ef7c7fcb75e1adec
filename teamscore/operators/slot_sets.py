"""Slot sets encoded as one 64-bit bitmask per *block* (16 boards by 4 rooms of a segment).

Every board and room maps to a block, so the encoding is lossless. It needs far fewer rows, and shuffling by block
keeps a segment's scores colocated. Shuffling by slot spreads them across partitions, which defeats partial
aggregation downstream.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    explode,
    floor,
    getbit,
    lit,
    pmod,
    sequence,
)

from teamscore.keys import SEGMENT_KEY

BLOCK_BOARDS, BLOCK_ROOMS = 16, 4

_BLOCK_ORIGIN_COLUMNS = ["_first_board", "_first_room"]
BLOCK_KEY = [*SEGMENT_KEY, *_BLOCK_ORIGIN_COLUMNS]
MASK_COLUMN = "_slot_mask"


def with_block_columns(slots: DataFrame) -> DataFrame:
    """Add the block origin columns of :data:`BLOCK_KEY`. A null board or room propagates to its origin column."""
    board_offset, room_offset = _block_offsets()
    return slots.withColumns(
        {
            "_first_board": col("board") - board_offset,
            "_first_room": col("room") - room_offset,
        }
    )


def drop_block_columns(df: DataFrame) -> DataFrame:
    """Drop the temporary block origin and bitmask columns."""
    return df.drop(*_BLOCK_ORIGIN_COLUMNS, MASK_COLUMN)


def pack_slots(slots: DataFrame) -> DataFrame:
    """Pack slots into one :data:`MASK_COLUMN` bitmask per block. Duplicates are merged before the shuffle."""
    slot_bit = call_function("shiftleft", lit(1).cast("long"), _bit_index())
    return (
        with_block_columns(slots)
        .groupBy(BLOCK_KEY)
        .agg(bit_or(slot_bit).alias(MASK_COLUMN))
    )


def unpack_slots(masks: DataFrame) -> DataFrame:
    """Expand bitmasks into one row per slot."""
    bit_index = col("_bit")
    board = col("_first_board") + floor(bit_index / BLOCK_ROOMS)
    room = col("_first_room") + bit_index % BLOCK_ROOMS
    return (
        masks.withColumn(
            "_bit", explode(sequence(lit(0), lit(BLOCK_BOARDS * BLOCK_ROOMS - 1)))
        )
        .where(getbit(MASK_COLUMN, bit_index) == 1)
        .select(
            *SEGMENT_KEY,
            board.cast("int").alias("board"),
            room.cast("int").alias("room")
        )
    )


def diff_slot_masks(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return ``only_first`` and ``only_second`` bitmasks for each block where the two tables' slots differ."""
    packed_dfs = [
        pack_slots(df).withColumnRenamed(MASK_COLUMN, name)
        for name, df in (("first", first), ("second", second))
    ]
    first_mask, second_mask = (
        coalesce(bit_or(name), lit(0)) for name in ("first", "second")
    )
    only_first = first_mask.bitwiseAND(bitwise_not(second_mask))
    only_second = second_mask.bitwiseAND(bitwise_not(first_mask))
    return (
        DataFrame.unionByName(*packed_dfs, allowMissingColumns=True)
        .groupBy(BLOCK_KEY)
        .agg(only_first.alias("only_first"), only_second.alias("only_second"))
        .where(col("only_first") != col("only_second"))
    )


def is_in_mask() -> Column:
    """Return whether the row's slot is set in its joined bitmask. A null mask is treated as empty."""
    return getbit(MASK_COLUMN, _bit_index()).eqNullSafe(1)


def _block_offsets() -> tuple[Column, Column]:
    board_index = col("board").cast("long") - 1
    room_index = col("room").cast("long")
    return coalesce(pmod(board_index, BLOCK_BOARDS), lit(0)), coalesce(
        pmod(room_index, BLOCK_ROOMS), lit(0)
    )


def _bit_index() -> Column:
    board_offset, room_offset = _block_offsets()
    return (board_offset * BLOCK_ROOMS + room_offset).cast("int")
