"""Character references come out as Python's own HTML library decodes them."""

import html
import random

from pyspark.sql import functions as F

from casascope.functions import html as H


def test_references_equal_those_of_the_html_library(spark):
    rng = random.Random(3)
    names = sorted(name for name in html.entities.html5 if name.endswith(";"))
    bare = sorted(set(html.entities.html5) - set(names))
    texts = ["L&rsquo;anno", "&Agrave; B &ndash; C", "&amp;lt; &#38;lt;", "a & b &; &unknown; &#;", "&#128;&#x80;&#0;&#xD800;",
             "&#x1F3E0; &euro 5 &copy2024", "", "no reference", "&#9999999;", "&nbsp;x&nbsp;", "&lt&gt;&amp&amp;"]
    texts += ["".join(rng.choice(["&" + rng.choice(names), "&" + rng.choice(bare) + " ", "à ", "&", ";", "<", "x"])
                      for _ in range(30)) for _ in range(300)]
    texts += [f"&{name}" for name in names]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(8)
    decoded = {r.id: r.out for r in rows.select("id", H.decode_references(F.col("text")).alias("out")).collect()}
    assert [decoded[i] for i in range(len(texts))] == [html.unescape(t) for t in texts]
    assert spark.range(1).select(H.decode_references(F.lit(None).cast("string"))).first()[0] is None


def test_feature_texts_are_decoded(spark):
    page = '<dl class="im-features__list"><dt>Citt&agrave;</dt><dd>&Agrave; B &ndash; <b>L&rsquo;anno</b></dd></dl>'
    features = H.with_feature_map(spark.createDataFrame([(page,)], "html string")).first().features
    assert features == {"Città": "À B – L’anno"}
