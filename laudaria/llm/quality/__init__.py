"""Score document quality using weakly supervised rules and language-model perplexity."""
