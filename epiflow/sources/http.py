"""Fetching documents by URL as a Spark job.

Distinct URLs are spread over a stated number of partitions, which are fetched
in parallel, each with several requests at a time over connections that stay open;
the result has status, body and fetch time per URL.  Fetching is a side effect, so the result should be
written out (or checkpointed) before it is used more than once; otherwise
Spark may request the URLs again when it recomputes a partition.
"""

from __future__ import annotations

import http.client
import ssl
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from threading import Lock
from urllib.parse import quote, urljoin, urlsplit

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = "url string, status int, body string, fetched_at_ms bigint"

# A transport fetches one URL: (url) -> (status or None, UTF-8 body or None).
Transport = Callable[[str], tuple[int | None, str | None]]


class UrllibTransport:
    """HTTP(S) GET with a connection for each request, through the proxies that the environment names.

    Other schemes, such as ``file``, are refused.
    """

    def __init__(self, timeout: float = 10.0, user_agent: str = "epiflow-fetcher"):
        self.timeout = timeout
        self.user_agent = user_agent
        self._opener = urllib.request.build_opener()

    def __call__(self, url: str) -> tuple[int | None, str | None]:
        if not url.lower().startswith(("http://", "https://")):
            return None, None
        request = urllib.request.Request(url, headers={"User-Agent": self.user_agent})
        try:
            with self._opener.open(request, timeout=self.timeout) as response:
                status = getattr(response, "status", None) or 200
                body = response.read().decode("utf-8", errors="replace")
                return status, body if status == 200 else None
        except urllib.error.HTTPError as err:
            return err.code, None
        except (urllib.error.URLError, OSError, ValueError):
            return None, None


@cache
def tls_context() -> ssl.SSLContext:
    """TLS settings for all connections of a process: reading the trusted certificates anew takes longer than most requests."""
    context = ssl.create_default_context()
    context.set_alpn_protocols(["http/1.1"])
    context.post_handshake_auth = True
    return context


def open_connection(scheme: str, host: str, timeout: float) -> http.client.HTTPConnection:
    if scheme == "https":
        return http.client.HTTPSConnection(host, timeout=timeout, context=tls_context())
    return http.client.HTTPConnection(host, timeout=timeout)


class PooledTransport:
    """HTTP(S) GET over connections that stay open, for use by several threads.

    A request takes an idle connection to its host, or opens one, and hands it back
    after reading the response.  So a host has at most as many connections as there
    are requests at a time.  Hosts close idle connections when they like: a request
    that fails on a used one is sent once more, on a new one.  Over ``most_idle``
    idle connections, those of the host used least recently are closed.
    """

    def __init__(self, timeout: float = 10.0, user_agent: str = "epiflow-fetcher", most_redirects: int = 5, most_idle: int = 100,
                 connect: Callable[[str, str, float], http.client.HTTPConnection] = open_connection):
        self.timeout, self.user_agent, self.most_redirects, self.most_idle, self.connect = timeout, user_agent, most_redirects, most_idle, connect
        self._idle: list[tuple[tuple[str, str], http.client.HTTPConnection]] = []
        self._lock = Lock()

    def _take(self, host: tuple[str, str]) -> http.client.HTTPConnection | None:
        with self._lock:
            for at in reversed(range(len(self._idle))):
                if self._idle[at][0] == host:
                    return self._idle.pop(at)[1]
        return None

    def _give_back(self, host: tuple[str, str], connection: http.client.HTTPConnection) -> None:
        with self._lock:
            self._idle.append((host, connection))
            surplus = self._idle.pop(0)[1] if len(self._idle) > self.most_idle else None
        if surplus:
            surplus.close()

    def _get(self, url: str) -> tuple[int, bytes, str | None]:
        """Status, body and where the response points to."""
        parts = urlsplit(url)
        if parts.scheme not in ("http", "https") or not parts.hostname:
            raise ValueError(f"not an HTTP address: {url}")
        host = (parts.scheme, parts.netloc.rpartition("@")[2].lower())
        target = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
        while True:
            used = self._take(host)
            connection = used or self.connect(*host, self.timeout)
            try:
                connection.request("GET", quote(target, safe="%/:=&?~#+!$,;'@()*[]"), headers={"User-Agent": self.user_agent})
                response = connection.getresponse()
                found = response.status, response.read(), response.getheader("Location")
            except Exception as error:
                connection.close()
                if used and isinstance(error, (ConnectionError, http.client.BadStatusLine)):
                    continue
                raise
            if response.will_close:
                connection.close()
            else:
                self._give_back(host, connection)
            return found

    def __call__(self, url: str) -> tuple[int | None, str | None]:
        try:
            for _ in range(self.most_redirects + 1):
                status, body, location = self._get(url)
                if status not in (301, 302, 303, 307, 308) or not location:
                    break
                url = urljoin(url, location)
            return status, body.decode("utf-8", errors="replace") if status == 200 else None
        except (OSError, ValueError, http.client.HTTPException):
            return None, None

    def close(self) -> None:
        with self._lock:
            idle, self._idle = self._idle, []
        for _, connection in idle:
            connection.close()


def fetch_urls(urls: DataFrame, url_col: str = "url",
               transport_factory: Callable[[], Transport] = PooledTransport,
               partitions: int = 64, at_once: int = 8) -> DataFrame:
    """Fetch each distinct URL once: ``url, status, body, fetched_at_ms``.

    ``body`` is the text of a 200 response and null otherwise; a failed
    connection gives a null status.  ``transport_factory`` is called once per
    partition, so what it sets up is shared by the partition's URLs; up to
    ``at_once`` threads call the transport at a time.  A ``close`` method, if it has one, is called at the end.
    """
    distinct = urls.select(F.col(url_col).alias("url")).where(F.col("url").isNotNull()).distinct()
    distinct = distinct.repartition(partitions, "url")

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        transport = transport_factory()

        def fetch(url: str) -> tuple[str, int | None, str | None, int]:
            status, body = transport(url)
            return url, status, body, int(time.time() * 1000)

        try:
            with ThreadPoolExecutor(at_once) as threads:
                for pdf in batches:
                    yield pd.DataFrame(list(threads.map(fetch, pdf["url"])), columns=["url", "status", "body", "fetched_at_ms"]).astype(
                        {"status": "Int32", "fetched_at_ms": "int64"})
        finally:
            getattr(transport, "close", lambda: None)()

    return distinct.mapInPandas(fetch_partition, FETCH_SCHEMA)
