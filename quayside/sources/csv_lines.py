"""CSV files held as physical lines, split into records and fields on Spark.

Input is a table of lines: ``file_path``, ``line_no`` (from 1) and ``line``
(the text without its line feed).  A file's text is its lines in ``line_no``
order, each followed by a line feed.  Records follow RFC 4180: comma
separator, double-quote quoting with doubled quotes, line breaks allowed
inside quotes, and a carriage return right before the line feed that ends a
record is not data.  Record 1 of a file is its header.

Where a record ends depends on the quote parity of everything before it, a
running total over the file.  A single file may hold a large share of all
lines, so the running total is never computed by one task per file:

1. lines are cut into chunks of ``chunk_lines`` consecutive lines and each
   chunk computes its local quote parity with a window over the chunk;
2. one small row per chunk carries the chunk's totals; a window over these
   rows per file (``lines / chunk_lines`` rows) yields each chunk's incoming
   parity, the last record start before it and the records started before it;
3. the carries are joined back on (file, chunk), co-partitioned with step 1.

A quote that is never closed would make the rest of its file one record.  It is
there when a file's quotes are odd in number, and then the record left open at
the end begins on the last line with an odd number of quotes.  That line is cut:
it becomes one malformed record, and reading starts anew on the next line.  All
later lines have their quotes in pairs, so one cut mends a file.  A file whose
header is cut has no columns to read by and gives no records.

Where the result may be written on the way (``stage``), the totals come first.  A chunk
in which every line has its quotes in pairs, as nearly all have, then needs no order:
each of its lines is a record, and none is moved or written.  Only other chunks take step 1.

Only lines of records that span several lines are grouped to rebuild the
record text; single-line records (nearly all) are never regrouped.  Each
file's header is parsed from its first record and attached to the lines per
(file, chunk), so the chunk window's shuffle is the only one that moves all
lines, and no task ever holds more than one chunk of one file for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.names import BOM, dedupe_names, sanitize_name

DEFAULT_CHUNK_LINES = 1 << 16

# A quoted field: opening quote, text without quotes or with doubled quotes,
# closing quote.  Written as an unrolled loop with possessive quantifiers so
# matching long fields stays linear and does not recurse per character.
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
# One field: starts at the record start or right after a comma; a quoted
# field may be followed by stray text up to the next comma (kept as data).
FIELD_PATTERN = r'(?s)(?:^|(?<=,))(' + QUOTED + r'[^,]*+|[^,]*+)'


def count_char(c: Column, ch: str) -> Column:
    """Occurrences of the single character ``ch`` in ``c``."""
    return F.length(c) - F.length(F.replace(c, F.lit(ch), F.lit("")))


def csv_lines_only(lines: DataFrame) -> DataFrame:
    """Lines of files whose name ends in ``.csv`` exactly."""
    return lines.where(F.col("file_path").endswith(".csv"))


def mark_lines(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES, stage=None
               ) -> tuple[DataFrame, DataFrame]:
    """Mark every line with its record: (marked lines, per-chunk carries).

    Marked lines keep file_path, line_no, line and add ``_chunk``,
    ``_start`` (the line starts a record), ``_ends`` (its line feed ends the
    record), ``_rec_line`` (the record's first line) and ``_rec_no`` (the
    record's ordinal in the file, 1 = header).  They stay hash-partitioned
    by (file_path, _chunk), so later joins on that pair do not move them.
    ``_cut`` marks the line of a quote that is never closed.

    ``stage(name, df)`` may write the chunks' totals and the marked lines of chunks that
    hold a quote left open; all other lines are marked where they are read.
    """
    chunk = F.floor((F.col("line_no") - 1) / F.lit(chunk_lines)).cast("long")
    base = (lines.select("file_path", "line_no", "line")
            .withColumn("_chunk", chunk)
            .withColumn("_q", F.pmod(count_char(F.col("line"), '"'), F.lit(2)).cast("int")))

    every_line = base
    if stage is not None:
        totals = stage("_chunks", base.groupBy("file_path", "_chunk").agg(
            F.sum("_q").alias("_odd_lines"), F.min("line_no").alias("_first"), F.max("line_no").alias("_end"),
            F.count(F.lit(1)).alias("_n")))
        # Lines are counted by their numbers, so none may be missing between them.
        paired = (F.col("_odd_lines") == 0) & (F.col("_end") - F.col("_first") + 1 == F.col("_n"))
        base = base.join(totals.where(~paired).select("file_path", "_chunk"), ["file_path", "_chunk"], "left_semi")

    in_chunk = Window.partitionBy("file_path", "_chunk").orderBy("line_no")
    before = in_chunk.rowsBetween(Window.unboundedPreceding, -1)
    local = base.withColumn("_lb", F.pmod(F.coalesce(F.sum("_q").over(before), F.lit(0)),
                                          F.lit(2)).cast("int"))

    # One row per chunk: its parity and, for either incoming parity, the last
    # line that would start a record and how many lines would.
    per_chunk = local.groupBy("file_path", "_chunk").agg(
        F.pmod(F.sum("_q"), F.lit(2)).cast("int").alias("_tq"),
        F.max(F.when(F.col("_q") == 1, F.col("line_no"))).alias("_odd"),
        F.max("line_no").alias("_end"),
        F.max(F.when(F.col("_lb") == 0, F.col("line_no"))).alias("_last0"),
        F.max(F.when(F.col("_lb") == 1, F.col("line_no"))).alias("_last1"),
        F.count_if(F.col("_lb") == 0).alias("_cnt0"),
        F.count_if(F.col("_lb") == 1).alias("_cnt1"))
    if stage is not None:
        nothing = F.lit(None).cast("long")
        per_chunk = per_chunk.withColumn("_first", nothing).unionByName(totals.where(paired).select(
            "file_path", "_chunk", F.lit(0).alias("_tq"), nothing.alias("_odd"), "_end", F.col("_end").alias("_last0"),
            nothing.alias("_last1"), F.col("_n").alias("_cnt0"), F.lit(0).cast("long").alias("_cnt1"), "_first"))
    over_chunks = Window.partitionBy("file_path").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1)
    whole_file = Window.partitionBy("file_path")
    carry = per_chunk.withColumn("_cut_line", F.when(
        F.pmod(F.sum("_tq").over(whole_file), F.lit(2)) == 1, F.max("_odd").over(whole_file)))
    after_cut = F.coalesce(F.col("_chunk") * chunk_lines >= F.col("_cut_line"), F.lit(False))
    carry = carry.withColumn("_cp", F.when(after_cut, 0).otherwise(
        F.pmod(F.coalesce(F.sum("_tq").over(over_chunks), F.lit(0)), F.lit(2))).cast("int"))
    # Every line after the cut one starts a record.
    mended = F.when(~after_cut & (F.col("_end") > F.col("_cut_line")), F.col("_end") - F.col("_cut_line"))
    carry = carry.withColumn("_own_last", F.when(mended > 0, F.col("_end"))
                             .when(F.col("_cp") == 0, F.col("_last0")).otherwise(F.col("_last1")))
    carry = carry.withColumn("_own_cnt", F.when(F.col("_cp") == 0, F.col("_cnt0"))
                             .otherwise(F.col("_cnt1")) + F.coalesce(mended, F.lit(0)))
    carry = carry.select(
        "file_path", "_chunk", "_cp", "_cut_line",
        F.max("_own_last").over(over_chunks).alias("_carry_start"),
        F.coalesce(F.sum("_own_cnt").over(over_chunks), F.lit(0)).alias("_carry_cnt"),
        *(["_first"] if stage is not None else []))
    if stage is not None:
        carry = stage("_carries", carry)

    joined = local.join(carry.drop("_first"), ["file_path", "_chunk"])
    past_cut = F.coalesce(F.col("line_no") > F.col("_cut_line"), F.lit(False))
    is_cut = F.coalesce(F.col("line_no") == F.col("_cut_line"), F.lit(False))
    is_start = past_cut | (F.pmod(F.col("_cp") + F.col("_lb"), F.lit(2)) == 0)
    ends = past_cut | is_cut | (F.pmod(F.col("_cp") + F.col("_lb") + F.col("_q"), F.lit(2)) == 0)
    upto = in_chunk.rowsBetween(Window.unboundedPreceding, 0)
    marked = (joined
              .withColumn("_start", is_start)
              .withColumn("_ends", ends)
              .withColumn("_cut", is_cut)
              .withColumn("_rec_line", F.coalesce(
                  F.max(F.when(F.col("_start"), F.col("line_no"))).over(upto),
                  F.col("_carry_start")))
              .withColumn("_rec_no", F.col("_carry_cnt")
                          + F.count_if(F.col("_start")).over(upto))
              .drop("_q", "_lb", "_cp", "_cut_line", "_carry_start", "_carry_cnt"))
    if stage is not None:
        # Outside quotes each line is a record; inside, none starts or ends one.
        outside = F.col("_cp") == 0
        marked = stage("_marked", marked).unionByName(
            every_line.join(carry.where("_first is not null"), ["file_path", "_chunk"]).select(
                "file_path", "_chunk", "line_no", "line", outside.alias("_start"), outside.alias("_ends"),
                F.lit(False).alias("_cut"), F.when(outside, F.col("line_no")).otherwise(F.col("_carry_start")).alias("_rec_line"),
                (F.col("_carry_cnt") + F.when(outside, F.col("line_no") - F.col("_first") + 1).otherwise(0)).alias("_rec_no")))
    return marked, carry.select("file_path", "_chunk")


def _strip_cr(c: Column) -> Column:
    return F.when(c.endswith("\r"), F.substring(c, F.lit(1), F.length(c) - 1)).otherwise(c)


def assemble_records(marked: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Records from marked lines: file_path, line_no (first line),
    record_no, n_lines, text (without the closing line ending), cut (its quote
    is never closed), plus the per-file ``keep`` columns.

    Single-line records (nearly all) are taken as they are; only the lines
    of records spanning several lines are grouped, per record.
    """
    single = (marked.where(F.col("_start") & F.col("_ends"))
              .select("file_path", "line_no", F.col("_rec_no").alias("record_no"),
                      F.lit(1).alias("n_lines"), _strip_cr(F.col("line")).alias("text"),
                      F.col("_cut").alias("cut"), *keep))
    multi = (marked.where(~(F.col("_start") & F.col("_ends")))
             .groupBy("file_path", F.col("_rec_line").alias("line_no"))
             .agg(F.max(F.when(F.col("_start"), F.col("_rec_no"))).alias("record_no"),
                  F.count(F.lit(1)).cast("int").alias("n_lines"),
                  F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_parts"),
                  *[F.first(k).alias(k) for k in keep])
             .select("file_path", "line_no", "record_no", "n_lines",
                     _strip_cr(F.array_join(F.transform("_parts", lambda p: p["line"]),
                                            "\n")).alias("text"), F.lit(False).alias("cut"), *keep))
    return single.unionByName(multi)


def split_records(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Records of every file: file_path, line_no (first physical line),
    record_no (1 = header), n_lines and text (without the closing line ending)."""
    marked, _ = mark_lines(lines, chunk_lines)
    return assemble_records(marked)


def raw_fields(text: Column) -> Column:
    """The raw (still quoted) field texts of a record."""
    return F.regexp_extract_all(text, F.lit(FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Field value: quotes removed and doubled quotes undone; an empty
    unquoted field is null, a quoted empty field is the empty string.

    A field that is one well-formed quoted string takes a plain string path;
    only a quoted field followed by stray text needs the pattern.
    """
    inner = F.substring(field, 2, F.length(field) - 2)
    undoubled = F.replace(inner, F.lit('""'), F.lit('"'))
    well_formed = (field.endswith('"') & (F.length(field) >= 2)
                   & ~F.replace(inner, F.lit('""'), F.lit("")).contains('"'))
    quoted = F.regexp_extract(field, "^(" + QUOTED + ")", 1)
    rest = F.substring(field, F.length(quoted) + 1, F.length(field))
    return (F.when(field == F.lit(""), F.lit(None).cast("string"))
            .when(~field.startswith('"'), field)
            .when(well_formed, undoubled)
            .when(F.length(quoted) >= 2,
                  F.concat(F.replace(F.substring(quoted, 2, F.length(quoted) - 2),
                                     F.lit('""'), F.lit('"')), rest))
            .otherwise(field))


def record_fields(text: Column) -> Column:
    """Array of field values of a record, unquoted.

    Records without a quote character are split on commas directly, and those
    with every field in quotes on the text between two fields, if that accounts for
    all their quotes.  Only others go through the field pattern.  An empty record
    (an empty line) has no fields, as in Python's csv module, so in a
    one-column file it is malformed rather than a single null.
    """
    plain = F.transform(F.split(text, ",", -1), lambda f: F.when(f != F.lit(""), f))
    quoted = F.split(F.substring(text, F.lit(2), F.length(text) - 2), '","', -1)
    return (F.when(text == F.lit(""), F.array().cast("array<string>"))
            .when(~text.contains('"'), plain)
            .when(text.startswith('"') & text.endswith('"') & ~text.contains('""')
                  & (count_char(text, '"') == 2 * F.size(quoted)), quoted)
            .otherwise(F.transform(raw_fields(text), unquote)))


def file_headers(records: DataFrame) -> DataFrame:
    """Header of every file: raw names, normalised unique names, count, cut.

    A byte-order mark at the start of the file is dropped before parsing.
    """
    hdr = (records.where(F.col("record_no") == 1)
           .select("file_path", "cut", F.regexp_replace("text", "^" + BOM, "").alias("_text")))
    raw = hdr.select("file_path", "cut", record_fields(F.col("_text")).alias("raw_names"))
    clean = F.transform("raw_names", lambda n: sanitize_name(F.coalesce(n, F.lit(""))))
    return raw.select("file_path", "raw_names", dedupe_names(clean).alias("column_names"),
                      F.size("raw_names").alias("n_expected"), "cut")


def parse_headers(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Headers of every ``.csv`` file among ``lines`` (see :func:`file_headers`).

    A header whose first line closes all its quotes is that line, and the
    ``line_no`` filter reaches the Parquet scan.  Only files whose first line
    leaves a quote open go through the full record split.
    """
    lines = csv_lines_only(lines)
    first = lines.where(F.col("line_no") == 1).withColumn(
        "_open", F.pmod(count_char(F.col("line"), '"'), F.lit(2)) == 1)
    whole = first.where(~F.col("_open")).select(
        "file_path", F.lit(1).alias("record_no"), _strip_cr(F.col("line")).alias("text"),
        F.lit(False).alias("cut"))
    open_files = first.where("_open").select("file_path")
    marked, _ = mark_lines(lines.join(open_files, "file_path", "left_semi"), chunk_lines)
    longer = assemble_records(marked.where(F.col("_rec_no") == 1)).select(*whole.columns)
    return file_headers(whole.unionByName(longer))


def with_fields(data: DataFrame) -> DataFrame:
    """Add fields, n_fields and well_formed to records carrying n_expected and cut."""
    return (data.withColumn("fields", record_fields(F.col("text")))
            .withColumn("n_fields", F.size("fields"))
            .withColumn("well_formed", (F.col("n_fields") == F.col("n_expected")) & ~F.col("cut")))


def parse_all(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES, stage=None) -> DataFrame:
    """Header and data records of every ``.csv`` file in one frame.

    Columns: file_path, line_no, record_no (1 = header), n_lines, text,
    fields (for the header: its raw names), column_names, n_expected,
    n_fields, well_formed, cut.  The header of each file is parsed from its first
    record (a handful of lines) and attached per (file, chunk): the one row
    per chunk is moved to the lines, which stay where the record split left
    them, so no file - however large - is ever gathered into one task.  Both
    kinds of record come from one shuffle of the lines, so the frame can be
    materialised in a single job.

    ``stage(name, df)`` may write tables on the way (see :func:`mark_lines`), so that no
    chunk is put in order twice.  Headers are written as well: Spark then knows their size
    before it joins them by file, and lines need not move to meet them while they are small.
    """
    marked, chunks = mark_lines(csv_lines_only(lines), chunk_lines, stage)
    header_records = assemble_records(marked.where(F.col("_rec_no") == 1))
    if stage is not None:
        header_records = stage("_header_records", header_records)
    headers = file_headers(header_records)
    if stage is not None:
        headers = stage("_headers", headers)
    names = headers.where(~F.col("cut")).select("file_path", "column_names", "n_expected")
    body = marked.where(F.col("_rec_no") > 1)
    if stage is not None:
        body = body.join(names, "file_path")
    else:
        body = body.join(chunks.join(names, "file_path"), ["file_path", "_chunk"])
    data = with_fields(assemble_records(body, keep=("column_names", "n_expected")))
    head = (header_records.drop("cut").join(headers, "file_path")
            .select("file_path", "line_no", "record_no", "n_lines", "text", "cut",
                    "column_names", "n_expected", F.col("raw_names").alias("fields"),
                    F.col("n_expected").alias("n_fields"), F.lit(None).cast("boolean")
                    .alias("well_formed")))
    return data.unionByName(head)


def split_parsed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(headers, data records) from :func:`parse_all`'s frame."""
    headers = parsed.where(F.col("record_no") == 1).select(
        "file_path", F.col("fields").alias("raw_names"), "column_names", "n_expected", "cut")
    return headers, parsed.where(F.col("record_no") > 1)


def parse_lines(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES
                ) -> tuple[DataFrame, DataFrame]:
    """(headers, data records) of every ``.csv`` file among ``lines``.

    Data records: file_path, line_no, record_no, n_lines, text, column_names,
    n_expected, fields, n_fields, well_formed, cut (see :func:`parse_all`).
    """
    return split_parsed(parse_all(lines, chunk_lines))


def long_values(data: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Well-formed records exploded to one row per column: file_path,
    line_no, position (from 1), column_name, value, plus ``keep`` columns."""
    good = data.where(F.col("well_formed"))
    zipped = F.arrays_zip(F.col("column_names").alias("column_name"),
                          F.col("fields").alias("value"))
    return (good.select("file_path", "line_no", *keep, F.posexplode(zipped))
            .select("file_path", "line_no", *keep,
                    (F.col("pos") + 1).cast("int").alias("position"),
                    F.col("col.column_name").alias("column_name"),
                    F.col("col.value").alias("value")))
