"""Find licence notices in documents.

Texts are cut into overlapping windows of words. MinHash bands retrieve the
templates a window may hold; the exact share of a template's five-word shingles
then decides. Shingles that no template has cannot count towards that share, so
windows are reduced to template shingles first: a window with a notice is then
nearly the template itself, and one-row bands find it with high probability.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.common import let, text_or_empty

SHINGLE_WORDS = 5
#: Characteristic sentences of common licences and notices.
TEMPLATES = {
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the License",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
    ),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted",),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",),
    "CC-BY-4.0": ("This work is licensed under a Creative Commons Attribution 4.0 International License.",),
}


def shingles(text: Column) -> Column:
    """Hashes of all five-word runs, in order; words are letters and digits in lower case."""
    found = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    return let(
        found,
        lambda w: F.slice(
            F.transform(w, lambda _, i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE_WORDS)])),
            F.lit(1),
            F.greatest(F.size(w) - SHINGLE_WORDS + 1, F.lit(0)),
        ),
    )


def signature(values: Column, bands: int) -> Column:
    """MinHash values of a set of shingles, one for each band."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(bands - 1)),
        lambda band: F.array_min(F.transform(values, lambda s: F.xxhash64(s, band))),
    )


def scan_licenses(
    docs: DataFrame,
    templates: dict[str, tuple[str, ...]] = TEMPLATES,
    window: int = 64,
    bands: int = 64,
    min_containment: float = 0.8,
) -> DataFrame:
    """(doc_id, license, template, containment, n_windows) for each notice found.

    ``containment`` is the largest share of the template's shingles in one
    window. Windows start every ``window / 2`` shingles, so a template of up to
    half a window lies within one; longer ones are refused. With template share
    s = 1/9, the least that two neighbouring notices of one and eight shingles
    allow, a candidate is missed with probability (1 - s) ** bands = 0.05 %.
    NULL and short texts have no notices. Rows with equal ids count as one
    document.
    """
    spark, half = docs.sparkSession, window // 2
    known = (
        spark.createDataFrame([(k, t) for k, ts in templates.items() for t in ts], "license string, template string")
        .withColumn("wanted", F.array_distinct(shingles(F.col("template"))))
    )
    held = known.collect()
    if bad := [r.template for r in held if not 0 < len(r.wanted) <= half]:
        raise ValueError(f"templates need {SHINGLE_WORDS} to {half + SHINGLE_WORDS - 1} words: {bad}")
    universe = F.array(*[F.lit(s) for s in sorted({s for r in held for s in r.wanted})])
    texts = docs.select("doc_id", shingles(text_or_empty()).alias("all")).where(F.arrays_overlap("all", universe))
    starts = F.sequence(F.lit(0), F.greatest(F.size("all") - half, F.lit(0)), F.lit(half))
    windows = (
        texts.select("doc_id", "all", F.explode(starts).alias("start"))
        .select("doc_id", "start", F.array_intersect(F.slice("all", F.col("start") + 1, F.lit(window)), universe).alias("own"))
        .where(F.size("own") > 0)
    )
    # One row for each band of each template, whatever the data.
    retrieved = known.select("*", F.posexplode(signature(F.col("wanted"), bands)).alias("band", "value"))
    share = F.size(F.array_intersect("own", "wanted")) / F.size("wanted")
    return (
        windows.select("*", F.posexplode(signature(F.col("own"), bands)).alias("band", "value"))
        .join(F.broadcast(retrieved), ["band", "value"])
        .withColumn("containment", share)
        .where(F.col("containment") >= min_containment)
        .groupBy("doc_id", "license", "template")
        .agg(F.max("containment").alias("containment"), F.count_distinct("start").alias("n_windows"))
    )


def license_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in all documents."""
    return scan_licenses(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))
