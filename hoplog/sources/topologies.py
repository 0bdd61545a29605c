"""Topology files (YAML), read into one typed table of ASes and links.

Most files are written line by line: sections at the left edge, entries below
them, and every bracket closed on its own line.  Such a file is cut into its
entries, so many tasks share a large one.  Each line has to know its section and
its entry's place there; both are carried forward within each split of a file,
and from split to split over a small table with one row per split.

All other layouts YAML allows (one large bracket, anchors, texts over several
lines) are read as one document each.  Either way the same parser reads the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hoplog.session import materialize
from hoplog.sources.files import matches, path_part

try:
    import yaml
except ImportError:
    yaml = None

SECTIONS = {"ASes": "as", "links": "link", "defaults": "default"}

#: Quoted text has no structure of its own.
QUOTED = r""""(?:[^"\\]|\\.)*"|'(?:[^']|'')*'"""
COMMENT = r"(^|\s)#.*$"
#: A key, or an item of a list.
ENTRY_LINE = r"^ *(- .*|[^ -].*:( .*)?)$"
#: Anchors, aliases, tags, texts over several lines, complex keys and directives; also open quotes and tabs.
SPECIAL = r"""["'\t]|(^|[ ,\[{])[&*!|>?%@`]"""

ALGORITHM = pa.struct([("file", pa.string()), ("id", pa.string()), ("originate", pa.string())])
PARSED = pa.schema([
    ("topo", pa.string()), ("kind", pa.string()), ("pos", pa.int64()), ("name", pa.string()),
    ("own", pa.map_(pa.string(), pa.string())), ("algorithms", pa.list_(ALGORITHM)), ("reason", pa.string()),
])
PARSED_SQL = (
    "topo string, kind string, pos long, name string, own map<string,string>, "
    "algorithms array<struct<file:string,id:string,originate:string>>, reason string"
)


# ------------------------------------------------------------------- parser


def _pairs(node, what: str) -> list[tuple]:
    """Key and value nodes of a mapping; merged mappings come first, so that own keys win."""
    if node.tag.endswith(":null"):
        return []
    if not isinstance(node, yaml.MappingNode):
        raise ValueError(f"{what} is no mapping")
    merged = [v for k, v in node.value if k.tag.endswith(":merge")]
    merged = [m for v in merged for m in (v.value if isinstance(v, yaml.SequenceNode) else [v])]
    return [p for m in merged for p in _pairs(m, what)] + [(k, v) for k, v in node.value if not k.tag.endswith(":merge")]


def _items(node, what: str) -> list:
    if node.tag.endswith(":null"):
        return []
    if not isinstance(node, yaml.SequenceNode):
        raise ValueError(f"{what} is no list")
    return node.value


def _text(node) -> str | None:
    """The text of a scalar as written, whatever type it looks like."""
    return node.value if isinstance(node, yaml.ScalarNode) and not node.tag.endswith(":null") else None


def _texts(node, what: str) -> dict[str, str | None]:
    return {_text(k): _text(v) for k, v in _pairs(node, what) if _text(k) is not None and isinstance(v, yaml.ScalarNode)}


def _algorithms(entry) -> list[dict] | None:
    for key, irec in _pairs(entry, "an entry"):
        if _text(key) == "irec":
            for inner, listed in _pairs(irec, "irec"):
                if _text(inner) == "algorithms":
                    return [{f.name: _texts(a, "an algorithm").get(f.name) for f in ALGORITHM} for a in _items(listed, "algorithms")]
    return None


def section_entries(section: str, node) -> Iterator[dict]:
    """The entries of one section in order, repeated names included."""
    kind = SECTIONS[section]
    if kind == "link":
        for item in _items(node, section):
            yield {"kind": kind, "own": list(_texts(item, "a link").items())}
    else:
        for key, value in _pairs(node, section):
            row = {"kind": kind, "name": _text(key)}
            if kind == "as":
                yield row | {"own": list(_texts(value, "an AS").items()), "algorithms": _algorithms(value)}
            else:
                yield row | {"own": [("value", _text(value))]}


def _parsed(topo: str, section: str | None, place: int, text: str) -> Iterator[dict]:
    """Entries of one section from ``place`` on, or of a whole document if ``section`` is None."""
    try:
        node = yaml.compose(text, Loader=getattr(yaml, "CSafeLoader", yaml.SafeLoader))
        if node is None:
            raise ValueError("the file is empty")
        parts = [(section, node)] if section else [(_text(k), v) for k, v in _pairs(node, "the document")]
        rows = [
            {"topo": topo, "pos": place + i} | entry
            for name, part in parts if name in SECTIONS for i, entry in enumerate(section_entries(name, part))
        ]
    except (yaml.YAMLError, ValueError, RecursionError) as error:
        rows = [{"topo": topo, "reason": " ".join(str(error).split()) or type(error).__name__}]
    yield from rows


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [row for part in batch.to_pylist() for row in _parsed(part["topo"], part["section"], part["place"], part["text"])]
        yield pa.RecordBatch.from_pylist(rows, PARSED)


# ------------------------------------------------------- cutting into entries


def _structured(lines: DataFrame) -> DataFrame:
    """What each line is: ``bare`` text without comments and quoted parts, its indentation, and the section it opens."""
    bare = F.rtrim(F.regexp_replace(F.regexp_replace("line", QUOTED, "Q"), COMMENT, ""))

    def count(char: str) -> Column:
        return F.length("bare") - F.length(F.replace("bare", F.lit(char), F.lit("")))

    marker = F.col("bare") == "---"
    opens = F.col("bare").rlike("^[^ -]")
    odd = (
        F.col("bare").rlike(SPECIAL) | ~F.col("bare").rlike(ENTRY_LINE) | (count("{") != count("}")) | (count("[") != count("]"))
        | (opens & ~F.col("bare").rlike("^[^ :]+:$"))
    )
    filled = (F.col("bare") != "") & ~marker
    return lines.withColumn("bare", bare).select(
        "topo", "block", "pos", "line", "bare", marker.alias("marker"), filled.alias("filled"), (filled & odd).alias("odd"),
        (F.length("bare") - F.length(F.ltrim("bare"))).alias("indent"),
        F.when(filled & opens, F.regexp_extract("line", r"""^["']?([^"':]*)""", 1)).alias("opened"),
    )


def _carried(lines: DataFrame, value: str, name: str, keys: list[str]) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the lines of the same ``keys`` up to each line, across the splits of a file."""
    within = Window.partitionBy(*keys, "block").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*keys).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy(*keys, "block").agg(F.sum(value).alias("_sum"))
    splits = splits.select(*keys, "block", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    return lines.join(splits, [*keys, "block"]).withColumn(name, F.col("_before") + F.sum(value).over(within)).drop("_before")


def _entry_texts(lines: DataFrame) -> DataFrame:
    """The text of every entry with its section and its place there, of files in the usual layout."""
    numbered = _carried(
        lines.where("filled").withColumn("_opens", F.col("opened").isNotNull().cast("int")), "_opens", "part", ["topo"]
    )
    parts = numbered.groupBy("topo", "part").agg(
        F.max("opened").alias("section"), F.min(F.when(F.col("opened").isNull(), F.col("indent"))).alias("_first")
    )
    inside = numbered.where("opened IS NULL").join(parts, ["topo", "part"]).where(F.col("section").isin(*SECTIONS))
    begins = (F.col("indent") == F.col("_first")).cast("int")
    placed = _carried(inside.withColumn("_begins", begins), "_begins", "_place", ["topo", "part"])
    ordered = F.sort_array(F.collect_list(F.struct("block", "pos", "line")))
    return placed.groupBy("topo", "part", "section", (F.col("_place") - 1).alias("place")).agg(
        F.array_join(F.transform(ordered, lambda x: x["line"]), "\n").alias("text")
    ).select("topo", "section", "place", "text")


# ------------------------------------------------------------------- reader


def _boolean(text: Column) -> Column:
    return F.when(F.lower(text).isin("true", "yes", "on"), True).when(F.lower(text).isin("false", "no", "off"), False)


def _table(parsed: DataFrame) -> DataFrame:
    """Typed rows; of ASes with the same name in a file only the last one."""
    def own(name: str) -> Column:
        return F.try_element_at("own", F.lit(name))

    def default(name: str) -> Column:
        return F.max_by(own("value"), F.when(F.col("name") == name, F.col("pos")))

    defaults = parsed.where("kind = 'default'").groupBy("topo").agg(
        default("mtu").try_cast("int").alias("default_mtu"), default("endhost_port_range").alias("default_port_range")
    )
    entries = parsed.where("kind <> 'default'")
    row = F.struct(*[c for c in entries.columns if c not in ("topo", "kind")])
    last = entries.groupBy("topo", "kind", "name", F.when(F.col("kind") == "link", F.col("pos")).alias("_link")).agg(
        F.max_by(row, "pos").alias("row")
    ).select("topo", "kind", "row.*")
    algorithms = F.transform("algorithms", lambda a: F.struct(
        a["file"].alias("file"), a["id"].try_cast("int").alias("id"), _boolean(a["originate"]).alias("originate")
    ))
    return last.join(defaults, "topo", "left").select(
        "topo", "kind", "pos", F.col("name").alias("isd_as"),
        *[_boolean(own(c)).alias(c) for c in ("core", "voting", "authoritative", "issuing")],
        own("cert_issuer").alias("cert_issuer"), _boolean(own("test_dispatcher")).alias("test_dispatcher"),
        own("endhost_port_range").alias("endhost_port_range"), own("dispatched_ports").alias("dispatched_ports"),
        own("dynamic_racs").try_cast("int").alias("dynamic_racs"), algorithms.alias("algorithms"),
        own("a").alias("a"), own("b").alias("b"), own("linkAtoB").alias("link_type"), own("bw").try_cast("int").alias("bw"),
        own("mtu").try_cast("int").alias("mtu"), own("underlay").alias("underlay"), "default_mtu", "default_port_range",
    )


def read_topology_files(spark: SparkSession, pattern: str) -> tuple[DataFrame, DataFrame]:
    """ASes and links of all topology files that match ``pattern``, and the files that can't be read with a reason.

    One row per AS (``kind`` as) and link (``kind`` link) with its place ``pos``
    in its section, its own values as written, and the defaults of its file.
    Nothing is filled in.  A file is read as a whole or not at all.
    """
    if yaml is None:
        raise ImportError("reading topology files needs the package PyYAML")
    lines = _structured(spark.read.text(pattern).select(
        path_part(1).alias("topo"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("pos"), F.col("value").alias("line"),
    ))
    at = F.struct("block", "pos")
    layouts = materialize(lines.groupBy("topo").agg(
        (F.bool_or("odd") | (F.count_if("marker") > 1) | ~F.bool_or("filled") | F.coalesce(
            F.min(F.when(F.col("marker"), at)) > F.min(F.when(F.col("filled"), at)), F.lit(False)
        )).alias("odd")
    ))
    usual = _entry_texts(lines.join(layouts.where("NOT odd").select("topo"), "topo", "left_semi"))
    parsed = materialize(usual.mapInArrow(_parse, PARSED_SQL))
    failed = parsed.where("reason IS NOT NULL").select("topo").distinct()
    whole = layouts.where("odd").select("topo").unionByName(failed)
    documents = lines.join(whole, "topo", "left_semi").groupBy("topo").agg(
        F.sort_array(F.collect_list(F.struct("block", "pos", "line"))).alias("lines")
    ).select(
        "topo", F.lit(None).cast("string").alias("section"), F.lit(0).cast("long").alias("place"),
        F.array_join(F.transform("lines", lambda x: x["line"]), "\n").alias("text"),
    )
    others = materialize(documents.mapInArrow(_parse, PARSED_SQL))
    empty = spark.createDataFrame(
        [(f.getPath().getName(), "the file is empty") for f in matches(spark, pattern) if f.getLen() == 0],
        "topo string, reason string",
    )
    unreadable = others.where("reason IS NOT NULL").select("topo", "reason").unionByName(empty)
    readable = parsed.join(failed, "topo", "left_anti").unionByName(others.where("reason IS NULL"))
    return _table(readable), unreadable
