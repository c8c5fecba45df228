"""A client for the chat completions API supported by most model servers."""

import json
import os
import time
import urllib.request
from dataclasses import dataclass
from email.utils import mktime_tz, parsedate_tz
from http import HTTPStatus
from urllib.error import HTTPError

TOKEN_ENV_VAR = "LAUDARIA_MODEL_TOKEN"

_THROTTLE_STATUS_CODES = (HTTPStatus.TOO_MANY_REQUESTS, HTTPStatus.SERVICE_UNAVAILABLE)


class ServiceBusy(Exception):
    """The service is throttling or temporarily unavailable. `retry_after` is the delay in seconds, if given."""

    def __init__(self, message: str, retry_after: float | None = None):
        super().__init__(message)
        self.retry_after = retry_after


@dataclass(frozen=True)
class ChatClient:
    """Posts a request to `url` without retrying and returns the text of the first choice.

    The bearer token is read from the executor's environment, so it never appears in query plans or logs.
    """

    url: str
    timeout: float = 120.0

    def __call__(self, **payload: object) -> str | None:
        try:
            return self._post(payload)
        except HTTPError as error:
            if error.code in _THROTTLE_STATUS_CODES:
                raise ServiceBusy(
                    str(error), _parse_retry_after(error.headers.get("Retry-After", ""))
                ) from error
            raise

    def _post(self, payload: dict) -> str | None:
        request = urllib.request.Request(
            self.url, json.dumps(payload).encode(), {"Content-Type": "application/json"}
        )
        if token := os.environ.get(TOKEN_ENV_VAR):
            request.add_unredirected_header("Authorization", f"Bearer {token}")
        with urllib.request.urlopen(request, timeout=self.timeout) as response:
            return json.load(response)["choices"][0]["message"]["content"]


def _parse_retry_after(retry_after: str) -> float | None:
    """Parse a Retry-After header (seconds or an HTTP date) into a delay in seconds from now."""
    if retry_after.strip().isdecimal():
        return float(retry_after)
    retry_at = parsedate_tz(retry_after)
    return retry_at and max(mktime_tz(retry_at) - time.time(), 0.0)
