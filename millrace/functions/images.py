"""Operations on decoded images, represented as arrays of pixel rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from millrace.functions.columns import ColumnOrName


def reshape_pixels(pixels: ColumnOrName, width: int) -> Column:
    """Reshape a flat pixel array into rows of ``width``; the last row may be shorter."""
    height = F.ceil(F.array_size(pixels) / width).cast("int")
    return F.transform(
        F.array_repeat(F.lit(0), height),
        lambda _, i: F.slice(pixels, i * width + 1, width),
    )


def binarize(pixels: ColumnOrName, threshold: int = 127) -> Column:
    """Binarize a grayscale image: 1.0 above the threshold and 0.0 otherwise."""

    def binarize_row(row: Column) -> Column:
        return F.transform(
            row, lambda pixel: F.when(pixel > threshold, 1.0).otherwise(0.0)
        )

    return F.transform(pixels, binarize_row)
