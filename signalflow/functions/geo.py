"""Geohash encoding of latitude/longitude coordinates."""

from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard geohash base32 alphabet (five bits per character).
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def is_valid_point(lat: Column, lon: Column) -> Column:
    """Check whether latitude and longitude, in degrees, are within their valid ranges."""
    return lat.between(-90, 90) & lon.between(-180, 180)


def grid_cell(lat: Column, lon: Column, precision: int) -> tuple[Column, Column]:
    """Return a point's row and column index in the grid of `precision`-character geohashes.

    A point on a cell boundary belongs to the cell north or east of it, except at the grid's edge.
    """
    lat_bits, lon_bits = _bits_per_axis(precision)
    return _grid_index(lat, 180, lat_bits), _grid_index(lon, 360, lon_bits)


def geohash(row_index: Column, col_index: Column, precision: int) -> Column:
    """Encode a cell from `grid_cell` as a geohash."""
    lat_bits, lon_bits = _bits_per_axis(precision)

    def get_interleaved_bit(position: int) -> Column:
        grid_index, num_bits = (
            (row_index, lat_bits) if position % 2 else (col_index, lon_bits)
        )
        return F.getbit(grid_index, F.lit(num_bits - 1 - position // 2)).cast("int")

    def encode_char(start: int) -> Column:
        digit = reduce(
            add, (F.shiftleft(get_interleaved_bit(start + i), 4 - i) for i in range(5))
        )
        return F.substring(F.lit(GEOHASH_ALPHABET), digit + 1, 1)

    return F.concat(*map(encode_char, range(0, 5 * precision, 5)))


def _bits_per_axis(precision: int) -> tuple[int, int]:
    if not 1 <= precision <= 12:
        raise ValueError(f"a geohash has 1 to 12 characters, not {precision}")
    return 5 * precision // 2, (5 * precision + 1) // 2


def _grid_index(degrees: Column, span: int, num_bits: int) -> Column:
    cell_size = span / 2**num_bits
    approx_index = F.floor(degrees / cell_size)
    # Floating-point division can round a point just below a boundary up onto it. The
    # multiplication is exact, so use it to correct the index.
    index = approx_index - (approx_index * cell_size > degrees).cast("int")
    return F.least(index + 2 ** (num_bits - 1), F.lit(2**num_bits - 1))
