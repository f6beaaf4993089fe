"""Format conversations with text, images, audio and documents as training text with a loss mask."""
