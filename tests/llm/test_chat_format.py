"""Template compiling, escaping and the round trip of conversations."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from tunestar.llm import chat_format
from tunestar.llm.chat_format import CONTROLS, Controls, Template, TemplateError


def render(source: str, **names) -> str:
    return Template(source, Controls(CONTROLS)).render(**names)[0]


def test_template_language():
    assert render("a{{ 'b' + 'c' | upper }}{{ x.y['z'] }}{{ x.none }}", x={"y": {"z": 3}}) == "aBC3"
    choice = "{% for m in ms %}{% if m.r == 'u' %}U{% elif m.r in 'ab' %}{{ m.r }}{% else %}?{% endif %};{% endfor %}"
    assert render(choice, ms=[{"r": "u"}, {"r": "a"}, {"r": "z"}]) == "U;a;?;"
    assert render("{{ ' x ' | trim }}{% if not missing and 1 < 2 %}yes{% endif %}") == "xyes"
    text, spans = Template("é{% generation %}{{ t }}{% endgeneration %}.", Controls(CONTROLS)).render(t="abc")
    assert (text, spans) == ("éabc.", [(1, 4)])


def test_constants_are_folded():
    template = Template("a{{ 'b' }}{% if 1 == 1 %}c{% else %}d{% endif %}", Controls(CONTROLS))
    assert template.render()[0] == "abc"
    assert len(template.steps) <= 2


@pytest.mark.parametrize(
    "source", ["{{ open('x') }}", "{{ x.__class__() }}", "{% for x in y %}", "{% endif %}", "{{ 1 + }}", "{{ [1] }}", "{% include x %}", "{{ lambda: 1 }}"]
)
def test_nothing_else_is_allowed(source):
    with pytest.raises(TemplateError):
        Template(source, Controls(CONTROLS))


def test_data_objects_stay_closed():
    assert render("{{ x.__class__ }}{{ x.upper }}", x="text") == ""


def test_any_text_can_be_escaped_and_restored():
    controls, rng = Controls(CONTROLS), random.Random(3)
    parts = ["<", "\\", "/s>", "</s>", "[", "INST]", "/INST]", "[INST]", "[/INST]", "é", "\n", " "]
    for _ in range(5000):
        text = "".join(rng.choices(parts, k=rng.randrange(12)))
        escaped = controls.escape(text)
        assert controls.unescape(escaped) == text
        assert not any(c in escaped for c in CONTROLS)


def test_conversations_come_back(spark, sf001):
    rng = random.Random(8)
    # Made-up turns that speak in control strings.
    pieces = ["</s>", "[INST]", " ok ", "[/INST]", "\\", "<", "\n", "é🙂"]
    odd = [(10**12 + i, t, rng.choice(["user", "assistant", "a\nb", "[/INST]", None]), "".join(rng.choices(pieces, k=5))) for i in range(50) for t in range(4)]
    odd += [(None, 1, "assistant", None), (-7, None, None, None), (-7, 0, "assistant", "x" * 500_000), (-7, 0, "assistant", "x" * 500_000)]
    table = spark.read.parquet(sf001 + "/conversations.parquet").select("conv_id", "turn", "role", "text")
    table = table.union(spark.createDataFrame(odd, "conv_id long, turn long, role string, text string"))
    turns = defaultdict(list)
    for r in table.collect():
        turns[r.conv_id].append((-1 if r.turn is None else r.turn, r.role or "", r.text or ""))
    got = {r.conv_id: r for r in chat_format.format_and_read_back(table).collect()}
    assert set(got) == set(turns)
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for key, said in turns.items():
        said.sort()
        loss = "".join(text for _, role, text in said if role == "assistant")
        row = got[key]
        assert (row.n_turns, row.turns_sha256) == (len(said), sha("".join(f"{r}\n{t}\n" for _, r, t in said)))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), sha(loss))
    assert chat_format.format_and_read_back(table.limit(0)).count() == 0
