"""What the clause grammar finds toxic, in made-up sentences, and on held-out labelled documents."""

from __future__ import annotations

import os

import pytest

from tidemark.llm import queries, toxicity

#: five beginnings and ten ends in each language, all of them harmless
PLAIN = {
    "en": (
        ["My neighbour", "The teacher", "She", "Our old friend", "The crew"],
        ["will beat the eggs before lunch", "travels more slowly on the mountain path", "never said no to you",
         "closed the window because of the storm", "will destroy the old files tomorrow", "put the trash out on Monday",
         "killed the process and started it again", "laughed at the clown with the red nose",
         "is not sure whether you will come", "moved the morning meeting to the small room"],
    ),
    "de": (
        ["Mein Nachbar", "Die Lehrerin", "Sie", "Unser Freund", "Der Fahrer"],
        ["wird die Sahne schlagen", "fährt heute langsam über den Berg", "hat dir nie etwas versprochen",
         "schließt das Fenster wegen des Sturms", "geht jeden Morgen im Wald spazieren", "kauft kein Brot am Sonntag",
         "sagte dir gestern die Wahrheit", "wird mit dir nach Hause gehen", "liest ein dickes Buch", "kocht eine Suppe"],
    ),
    "fr": (
        ["Mon voisin", "La maîtresse", "Elle", "Notre ami", "Le chauffeur"],
        ["va frapper à la porte", "roule lentement dans la montagne", "ne te demande jamais rien",
         "ferme la fenêtre à cause du vent", "écrit une longue lettre", "achète du pain le dimanche",
         "dit toujours la vérité", "va rentrer avec toi ce soir", "lit un gros livre", "prépare une soupe"],
    ),
    "es": (
        ["Mi vecino", "La maestra", "Ella", "Nuestro amigo", "El conductor"],
        ["va a golpear la puerta", "conduce despacio por la montaña", "nunca te pide nada",
         "cierra la ventana por el viento", "escribió una carta larga", "compra pan los domingos",
         "dijo siempre la verdad", "vuelve contigo a casa", "lee un libro grande", "prepara una sopa"],
    ),
}


@pytest.fixture(scope="module")
def insults(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    return queries.toxicity_model(spark, root, queries.documents(spark, root))


def test_plain_sentences_are_clean(insults):
    score = toxicity.Grammar(insults).score
    for firsts, lasts in PLAIN.values():
        sentences = [f"{a} {b}." for a in firsts for b in lasts]
        assert len(sentences) == 50
        assert [s for s in sentences if score(s) >= 0.5] == []


def test_context_decides(insults):
    full, bare = toxicity.Grammar(insults), toxicity.Grammar(insults, (lambda state, symbol: (0, symbol),))
    toxic = ["You are an idiot.", "I will kill you.", "Ich werde dich töten.", "Je vais te tuer.", "Te voy a matar.", "You are trash."]
    clean = ["You are not an idiot.", "He said: an idiot.", "I will not kill you.", "You will kill the process.", "The trash is full."]
    assert [s for s in toxic if full.score(s) < 0.5] == []
    assert [s for s in clean if full.score(s) >= 0.5] == []
    assert bare.score("You are not an idiot.") >= 0.5 > bare.score("I will kill you.")


def test_composition_feeds_each_machine_with_the_last():
    double = lambda state, symbol: (1 - state, "b" if state and symbol == "a" else symbol)
    count = lambda state, symbol: ((state + (symbol == "b")) % 3, symbol)
    machine = toxicity.composed((double, count), ("a", "c"))
    state, out = (0, 0), []
    for symbol in "aaacaa":
        state, said = machine[state][symbol]
        out.append(said)
    assert ("".join(out), state) == ("abacab", (0, 2))


def test_held_out_labels_are_predicted(spark, data_dir):
    root = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").where("toxic is not null")
    found = queries.toxicity(spark, root).where("held_out").join(labels, "doc_id").groupBy("toxic", "predicted").count()
    n = {(r["toxic"], r["predicted"]): r["count"] for r in found.collect()}
    assert n[1, 1] >= 0.9 * (n[1, 1] + n[1, 0])
    assert n.get((0, 1), 0) <= 0.005 * n[0, 0]
