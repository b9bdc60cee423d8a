"""File naming, layout and format settings for a feed."""

from dataclasses import dataclass
from typing import Literal

ExtraFields = Literal["truncate", "drop"]

# Null markers commonly written by spreadsheets and data tools.
COMMON_NULL_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None")


@dataclass(frozen=True)
class FeedSpec:
    """File format specification for a feed. The defaults describe the Brazilian daily portfolio files.

    Attributes:
        suffix: Only files with this exact suffix are archived and converted.
        name_pattern: Regex matched anywhere in a file name. Group 1 is the index code, group 2 the date token.
        encoding: Character encoding of the files.
        separator: Single-character field delimiter.
        skip_lines: Number of non-data lines to skip at the start of each file.
        label_line: Whether to also skip the first non-blank line after ``skip_lines`` as a header row.
        header: Expected column header. Used only by the layout check.
        extra_fields: Whether to truncate or drop lines with extra fields.
        null_tokens: Field values treated as null, in addition to the empty string.
        thousands_mark: Thousands separator used in quantities.
        decimal_mark: Decimal separator used in weights.
        date_format: Spark datetime pattern of the date token.
        total_label: Code that identifies a file's totals row.
        footer_labels: Additional codes that identify summary rows rather than holdings.
    """

    suffix: str = ".csv"
    name_pattern: str = r"([A-Z0-9]+)Dia_([0-9]{2}-[0-9]{2}-[0-9]{2})\.csv"
    encoding: str = "ISO-8859-1"
    separator: str = ";"
    skip_lines: int = 2
    label_line: bool = False
    header: str = "Código;Ação;Tipo;Qtde. Teórica;Part. (%)"
    extra_fields: ExtraFields = "truncate"
    null_tokens: tuple[str, ...] = ()
    thousands_mark: str = "."
    decimal_mark: str = ","
    date_format: str = "dd-MM-yy"
    total_label: str = "Quantidade Teórica Total"
    footer_labels: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if len(self.separator) != 1 or self.separator in '"\r\n':
            raise ValueError(
                f"separator must be one character, no quote or line end: {self.separator!r}"
            )
        if self.skip_lines < 0:
            raise ValueError(f"skip_lines must not be negative: {self.skip_lines}")
        if self.extra_fields not in ("truncate", "drop"):
            raise ValueError(
                f"extra_fields must be 'truncate' or 'drop': {self.extra_fields!r}"
            )

    @property
    def summary_labels(self) -> tuple[str, ...]:
        """All codes that identify summary rows rather than holdings."""
        return (self.total_label, *self.footer_labels)


DEFAULT_FEED = FeedSpec()
