"""A small built-in English lexicon, used when no custom lexicon is provided."""

# Words that invert the polarity of the next sentiment word.
NEGATORS = (
    "barely",
    "cannot",
    "hardly",
    "neither",
    "never",
    "no",
    "nor",
    "not",
    "without",
)

# Words that amplify the next sentiment word.
INTENSIFIERS = (
    "absolutely",
    "completely",
    "deeply",
    "extremely",
    "highly",
    "incredibly",
    "really",
    "so",
    "super",
    "too",
    "totally",
    "truly",
    "very",
)

# Stop words: grammatical words that carry no topical meaning.
FUNCTION_WORDS = (
    "a about after again all am an and any are as at be because been before but by can could did do does for from "
    "had has have he her here him his how i if in into is it its just me more my now of on one or our out she "
    "should some still than that the their them then there these they this those to up us was we were what when "
    "where which who why will with would you your"
)

# Common sentiment words by weight, from most positive to most negative.
WORDS_BY_WEIGHT = {
    100: "awesome best brilliant excellent flawless magnificent outstanding perfect superb wonderful",
    80: "adore amazing beautiful delighted delightful fantastic gorgeous great happy love loved lovely thrilled",
    60: (
        "better clever enjoy enjoyed excited exciting friendly fun generous glad good impressive nice pleasant "
        "pleased proud recommend success successful win winning"
    ),
    40: "calm comfortable cool easy fair fast fresh helpful hopeful interesting reliable safe smooth strong useful",
    20: "acceptable adequate alright decent fine okay reasonable solid",
    -20: "average confusing late noisy odd pricey slow tired unclear",
    -40: "boring buggy difficult dull expensive lost mediocre overrated poor unreliable weak worried wrong",
    -60: (
        "angry annoyed annoying bad broken disappointed disappointing fail failed failure rude sad scary ugly "
        "unfair unhappy upset worse"
    ),
    -80: "cruel furious hate hated miserable nasty painful pathetic shameful stupid useless worthless",
    -100: "appalling atrocious awful disaster disgusting dreadful horrible terrible worst",
}
