"""Landing zipped ESRI shapefiles as one row per shape: its attributes and bounding box.

Only what scoring needs is decoded: each record's bounding box from the .shp file
and its attribute row from the .dbf file, following the public ESRI Shapefile
Technical Description (1998) and the dBase III table layout. Vertices are skipped.
Archives are listed without reading them and spread one per task; each task streams
its .shp and .dbf members record by record in bounded batches.
"""

from __future__ import annotations

import struct
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from arealens.sources.archives import list_archives, open_archives

BATCH_ROWS = 10_000
BOUNDS = ("lon_min", "lat_min", "lon_max", "lat_max")

# Shape types whose record content starts with a bounding box, and point types.
BOX_SHAPE_TYPES = {3, 5, 8, 13, 15, 18, 23, 25, 28, 31}
POINT_SHAPE_TYPES = {1, 11, 21}


def _read_exact(f, n: int) -> bytes:
    buf = f.read(n)
    if len(buf) != n:
        raise EOFError("truncated shapefile member")
    return buf


def shape_boxes(f) -> Iterator[tuple[float, float, float, float] | None]:
    """Bounding box (xmin, ymin, xmax, ymax) of each record of a .shp stream; None for a
    null shape."""
    header = _read_exact(f, 100)
    if struct.unpack(">i", header[0:4])[0] != 9994:
        raise ValueError("not a shapefile main file")
    while True:
        rec = f.read(8)
        if not rec:
            return
        if len(rec) != 8:
            raise EOFError("truncated shapefile record header")
        words = struct.unpack(">ii", rec)[1]
        content = _read_exact(f, 2 * words)
        shape_type = struct.unpack("<i", content[0:4])[0]
        if shape_type in BOX_SHAPE_TYPES:
            yield struct.unpack("<4d", content[4:36])
        elif shape_type in POINT_SHAPE_TYPES:
            x, y = struct.unpack("<2d", content[4:20])
            yield (x, y, x, y)
        else:
            yield None


def dbf_fields(f) -> tuple[int, list[tuple[str, str, int]]]:
    """Record count and (name, type, width) of each field of a .dbf stream; the stream is
    left at the first record."""
    head = _read_exact(f, 32)
    n_records, header_len, _record_len = struct.unpack("<IHH", head[4:12])
    fields = []
    consumed = 32
    while True:
        first = _read_exact(f, 1)
        consumed += 1
        if first == b"\r":
            break
        desc = first + _read_exact(f, 31)
        consumed += 31
        name = desc[0:11].split(b"\x00", 1)[0].decode("ascii").strip()
        fields.append((name, chr(desc[11]), desc[16]))
    _read_exact(f, header_len - consumed)
    return n_records, fields


def dbf_records(
    f, fields: list[tuple[str, str, int]], n_records: int, encoding: str = "utf-8"
) -> Iterator[tuple[bool, list[str | None]]]:
    """(deleted, values) of each record after the header; values are text, blank
    numbers, dates and logicals become None, character fields lose their padding."""
    for _ in range(n_records):
        flag = _read_exact(f, 1)
        values: list[str | None] = []
        for _name, ftype, width in fields:
            raw = _read_exact(f, width).decode(encoding, errors="strict")
            if ftype in "NFLD":
                values.append(raw.strip() or None)
            else:
                values.append(raw.rstrip(" \x00"))
        yield flag == b"*", values


def _members(zf: zipfile.ZipFile) -> list[tuple[str, str]]:
    """(shp, dbf) member pairs of an archive, matched by base name."""
    names = zf.namelist()
    pairs = []
    for shp in sorted(n for n in names if n.lower().endswith(".shp")):
        base = shp[:-4]
        dbf = next((n for n in names if n[:-4] == base and n.lower().endswith(".dbf")), None)
        if dbf is None:
            raise ValueError(f"{shp} has no attribute table beside it")
        pairs.append((shp, dbf))
    return pairs


def scan_boundaries(
    spark: SparkSession,
    source: str,
    attributes: list[tuple[str, T.DataType]],
    encoding: str = "utf-8",
) -> DataFrame:
    """One row per shape of every zipped shapefile under `source`: the named attribute
    fields (DBF names, matched case-insensitively and returned lower-case, cast to the
    given types) and the bounding box, NULL for shapes without geometry. Deleted DBF
    records are skipped together with their shapes. Shapes and attribute rows must be
    equally many, and names must be valid in `encoding`; anything else raises an error."""
    names = [n for n, _ in attributes]
    out_fields = [T.StructField(n.lower(), T.StringType()) for n in names] + [
        T.StructField(b, T.DoubleType()) for b in BOUNDS
    ]
    text_schema = T.StructType(out_fields)
    arrow_schema = pa.schema(
        [(n.lower(), pa.string()) for n in names] + [(b, pa.float64()) for b in BOUNDS]
    )
    wanted = [n.upper() for n in names]

    def land(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, zf in open_archives(batches):
            for shp, dbf in _members(zf):
                with zf.open(shp) as fs, zf.open(dbf) as fd:
                    yield from _pair_batches(fs, fd, wanted, arrow_schema, encoding)

    text = list_archives(spark, source).mapInArrow(land, text_schema)
    return text.select(
        *[text[n.lower()].cast(t).alias(n.lower()) for n, t in attributes], *BOUNDS
    )


def _pair_batches(fs, fd, wanted: list[str], schema: pa.Schema, encoding: str) -> Iterator[pa.RecordBatch]:
    n_records, fields = dbf_fields(fd)
    upper = [name.upper() for name, _, _ in fields]
    pos = [upper.index(w) if w in upper else None for w in wanted]
    cols: list[list] = [[] for _ in range(len(wanted) + len(BOUNDS))]

    def flush() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(cols, schema)], schema=schema
        )

    for box, (deleted, values) in zip(
        shape_boxes(fs), dbf_records(fd, fields, n_records, encoding), strict=True
    ):
        if deleted:
            continue
        for i, p in enumerate(pos):
            cols[i].append(values[p] if p is not None else None)
        for j in range(4):
            cols[len(wanted) + j].append(None if box is None else box[j])
        if len(cols[0]) >= BATCH_ROWS:
            yield flush()
            cols = [[] for _ in cols]
    if cols[0]:
        yield flush()
