"""Linear algebra on small matrices of column expressions, evaluated independently for each DataFrame row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column

from millwatch.functions.numbers import sum_columns

Matrix = Sequence[Sequence[Column]]


def submatrix(matrix: Matrix, row: int, column: int) -> Matrix:
    return [
        [entry for j, entry in enumerate(entries) if j != column]
        for i, entries in enumerate(matrix)
        if i != row
    ]


def cofactor(matrix: Matrix, row: int, column: int) -> Column:
    minor = determinant(submatrix(matrix, row, column))
    return -minor if (row + column) % 2 else minor


def determinant(matrix: Matrix) -> Column:
    if len(matrix) == 1:
        return matrix[0][0]
    return sum_columns(
        entry * cofactor(matrix, 0, column) for column, entry in enumerate(matrix[0])
    )
