"""Curated seed terms and allowlist for the toxicity lexicon, and the homoglyphs that normalization replaces."""

# English insults and threats, weighted from 0 to 1 by how reliably they signal toxicity. Training adds more terms.
SEED_TERMS = {
    "asshole": 1.0,
    "bastard": 0.8,
    "bitch": 0.9,
    "cretin": 0.9,
    "dumbass": 1.0,
    "fuck off": 1.0,
    "fuck you": 1.0,
    "go to hell": 0.8,
    "i hate you": 0.7,
    "idiot": 0.9,
    "idiots": 0.9,
    "imbecile": 0.9,
    "jerk": 0.5,
    "kill yourself": 1.0,
    "loser": 0.6,
    "moron": 0.9,
    "morons": 0.9,
    "piece of shit": 1.0,
    "scum": 0.8,
    "scumbag": 1.0,
    "shut up": 0.5,
    "stupid": 0.6,
    "trash": 0.4,
}

# Allowlist of benign phrases. Terms matched inside these phrases are ignored.
ALLOWED_PHRASES = (
    "bastard sword",
    "clean and jerk",
    "idiot proof",
    "jerk chicken",
    "keep it simple stupid",
    "knee jerk",
    "loser pays",
    "pond scum",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
)

# Digits, symbols, and Cyrillic and Greek letters used as substitutes for each Latin letter.
HOMOGLYPHS = {
    "a": "4@аАαΑ",
    "b": "8вВΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "3еЕεΕ",
    "g": "9",
    "h": "һнНΗ",
    "i": "1!lіІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "0оОοΟ",
    "p": "рРρΡ",
    "s": "5$ѕЅ",
    "t": "7тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "Ζ",
}
