"""Label vocabularies of the song catalog."""

# The ten genre labels of the catalog, exactly as spelled in clean records.
GENRES = (
    "Pop",
    "Rock",
    "Jazz",
    "Hip Hop",
    "Classical",
    "Electronic",
    "Country",
    "R&B",
    "Indie",
    "Metal",
)

# The eight mood labels of the catalog, exactly as spelled in clean records.
MOODS = (
    "Happy",
    "Sad",
    "Energetic",
    "Chill",
    "Melancholic",
    "Romantic",
    "Angry",
    "Peaceful",
)
