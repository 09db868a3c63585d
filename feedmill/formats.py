"""Supported output file formats and compression codecs."""

from __future__ import annotations

from dataclasses import dataclass

# The short name "avro" requires an extra package, but the underlying class ships with Spark SQL.
AVRO_SOURCE = "org.apache.spark.sql.avro.AvroFileFormat"

# For each format, maps the codec names used in dataset names to Spark's codec names.
# LZ4 in other Parquet tools corresponds to lz4_raw in Spark.
CODECS = {
    "avro": {"null": "uncompressed", "deflate": "deflate", "snappy": "snappy"},
    "parquet": {"NONE": "none", "SNAPPY": "snappy", "GZIP": "gzip", "LZ4": "lz4_raw"},
}


@dataclass(frozen=True)
class Target:
    """A supported combination of file format and compression codec."""

    file_format: str
    codec: str

    def __post_init__(self) -> None:
        if self.file_format not in CODECS:
            raise ValueError(
                f"Unknown format {self.file_format!r}; choose from {', '.join(CODECS)}."
            )
        if self.codec not in CODECS[self.file_format]:
            choices = ", ".join(CODECS[self.file_format])
            raise ValueError(
                f"Unknown {self.file_format} codec {self.codec!r}; choose from {choices}."
            )

    @property
    def spark_codec(self) -> str:
        return CODECS[self.file_format][self.codec]

    @property
    def suffix(self) -> str:
        """The suffix appended to the input name to form the output dataset name."""
        return f".{self.codec}.{self.file_format}"


ALL_OUTPUT_FORMATS = tuple(
    Target(file_format, codec)
    for file_format, codecs in CODECS.items()
    for codec in codecs
)
