"""Load plans for entire warehouse layers: steps, logging and failure handling."""
