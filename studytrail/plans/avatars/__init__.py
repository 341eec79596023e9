"""Student profile photo jobs. They use logged API responses and make no network calls."""
