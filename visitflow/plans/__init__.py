"""The two daily reports and the analyses built on them."""
