"""License notices in documents.

Documents and license templates are cut into shingles of five words.  A long
template is retrieved through MinHash: overlapping windows of a document and the
windows of a template share a band with a probability of over 99.8% if they are
80% alike.  A short notice has windows of a single shingle.  What is retrieved
counts once a stretch of the document holds 80% of the template's shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlife.llm.storage import saved
from fleetlife.llm.texts import bound

SHINGLE = 5
CONTAINED = 0.8
WINDOW, STRIDE = 16, 8
#: Bands of one hash each: windows with similarity s share at least one with probability 1 - (1 - s) ** 4.
#: Their leading bits differ, so they pick hashes independently of each other.
BANDS = [0x243F6A8885A308D3, 0x452821E638D01377, 0x2299F31D0082EFA9 - 2**63, 0x64E6C89452821E63 - 2**63]
#: Template keys that are broadcast; a larger set is joined by shuffling.
BROADCAST_KEYS = 200_000

#: Usual notices, by SPDX name.
TEMPLATES = {
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0",
    "Apache-2.0 header": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to "
        'in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    "MIT notice": "Released under the MIT License",
    "MIT permission": (
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the '
        '"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
        "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to "
        "the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software."),
    "GPL-3.0 notice": "licensed under the GNU General Public License, version 3",
    "GPL-3.0 header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    "GPL-2.0 notice": "licensed under the GNU General Public License, version 2",
    "GPL-2.0 header": (
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by "
        "the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    "AGPL-3.0 header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    "LGPL-2.1 header": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."),
    "MPL-2.0 header": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
        "file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    "BSD conditions": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
        "are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer."),
    "ISC permission": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the "
        "above copyright notice and this permission notice appear in all copies."),
    "CC-BY-SA-4.0 notice": "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0 notice": "licensed under a Creative Commons Attribution 4.0 International License",
}


def shingles(text: Column) -> Column:
    """Hashes of all five-word shingles in order; a shorter or null text has none."""
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{M}\p{N}]+", " ")), " ")
    return bound(words, _shingles)


def _shingles(words: Column) -> Column:
    count = F.size(words) - (SHINGLE - 1)
    return F.when(count > 0, F.transform(F.slice(words, F.lit(1), F.greatest(count, F.lit(1))), lambda word, i: F.xxhash64(
        word, *[F.get(words, i + k) for k in range(1, SHINGLE)]))).otherwise(F.array().cast("array<long>"))


def _band(kind: int, bits: int):
    """The least hash of a window after flipping ``bits``: each pattern of bits gives another order of the hashes."""
    return lambda x: F.struct(F.lit(kind).alias("kind"), x["at"].alias("at"),
                              F.array_min(F.transform(x["w"], lambda h: h.bitwiseXOR(F.lit(bits)))).alias("value"))


def window_keys(hashes: Column, stride: int) -> Column:
    """Structs ``kind``, ``at``, ``value``: kind 0 for every shingle, 1 and up for each band of the windows."""
    last = F.size(hashes) - WINDOW
    single = F.transform(hashes, lambda h, i: F.struct(F.lit(0).alias("kind"), i.alias("at"), h.alias("value")))
    windows = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0)), F.lit(stride)), lambda i: F.struct(i.alias("at"), F.slice(hashes, i + 1, WINDOW).alias("w")))
    bands = [F.transform(windows, _band(k, bits)) for k, bits in enumerate(BANDS, 1)]
    return F.when(last >= 0, F.concat(single, *bands)).otherwise(single)


def license_templates(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(TEMPLATES.items()), "license string, text string")


def license_notices(docs: DataFrame, templates: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each document and license whose notice it holds: ``key``, ``license``, ``containment``, ``first_word``.

    Licenses of one family have nearly the same text.  Of long notices that begin
    at about the same word only the one held most fully counts, and likewise of
    short ones.

    ``templates`` has ``license`` and ``text``; those under five words are never
    found.  Rows without a key are left out, null texts hold nothing, and other
    columns don't matter.
    """
    cut = templates.select("license", shingles(F.col("text")).alias("_s")).where(F.size("_s") > 0)
    sized = cut.select("license", F.size("_s").alias("length"), F.size(F.array_distinct("_s")).alias("distinct"), F.inline(bound(F.col("_s"), lambda s: window_keys(s, 1))))
    long_ = F.col("length") >= WINDOW + STRIDE
    known = saved(sized.where((F.col("kind") == 0) | long_).select("license", "length", "distinct", "kind", "value", (~long_ | (F.col("kind") > 0)).alias("retrieves"))
                  .distinct(), "license-keys")
    if known.count() <= BROADCAST_KEYS:
        known = F.broadcast(known)
    mine = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), shingles(F.col(text)).alias("_s"))
    hits = saved(mine.select("_key", F.inline(bound(F.col("_s"), lambda s: window_keys(s, STRIDE)))).join(known, ["kind", "value"]), "license-hits")
    # Stretches of twice the template's length overlap by half, so each notice lies whole in one of them.
    stretch = F.floor(F.col("at") / F.col("length"))
    found = (hits.withColumn("stretch", F.explode(F.array(stretch, stretch - 1)))
             .groupBy("_key", "license", "stretch", "distinct")
             .agg(F.max("retrieves").alias("retrieved"), F.min("at").alias("at"),
                  F.count_distinct(F.when(F.col("kind") == 0, F.col("value"))).alias("held"))
             .withColumn("containment", F.col("held") / F.col("distinct")).where(F.col("retrieved") & (F.col("containment") >= CONTAINED)))
    notices = found.groupBy("_key", "license", (F.col("distinct") >= WINDOW).alias("long")).agg(
        F.max("containment").alias("containment"), F.min("at").cast("long").alias("first_word"))
    near = Window.partitionBy("_key", "long").orderBy("first_word").rangeBetween(-WINDOW, WINDOW)
    return (notices.withColumn("best", F.max("containment").over(near)).where(F.col("containment") == F.col("best"))
            .select(F.col("_key").alias(key), "license", "containment", "first_word"))
