"""Wrapper around the JVM's ImageIO, used as an independent reference for our image codecs."""

import numpy as np
from py4j.protocol import Py4JJavaError

_TRAILERS = {b"\x89P": b"IEND\xaeB`\x82", b"\xff\xd8": b"\xff\xd9", b"BM": b""}


class ImageIO:
    def __init__(self, spark):
        self._jvm = spark._jvm
        self._codecs = self._jvm.javax.imageio.ImageIO
        self._codecs.setUseCache(False)
        self._input = self._jvm.java.io.ByteArrayInputStream
        self._allocate = self._jvm.java.nio.ByteBuffer.allocate

    def read(self, content):
        """Decode an image to a (height, width, channels) array, or return ``None`` if truncated or unreadable."""
        if (
            not content
            or content[:2] not in _TRAILERS
            or not content.endswith(_TRAILERS[content[:2]])
        ):
            return None
        try:
            image = self._codecs.read(self._input(content))
        except Py4JJavaError:
            return None
        width = image.getWidth()
        height = image.getHeight()
        buffer = self._allocate(4 * width * height)
        is_grayscale = image.getColorModel().getNumColorComponents() == 1
        pixels = image.getRGB(0, 0, width, height, None, 0, width)
        buffer.asIntBuffer().put(
            image.getRaster().getSamples(0, 0, width, height, 0, pixels)
            if is_grayscale
            else pixels
        )
        argb = np.frombuffer(buffer.array(), np.uint8).reshape(height, width, 4)
        return argb[:, :, 3 if is_grayscale else 1 :].astype(int)

    def convert(self, content, file_format, image_type):
        """Convert an image to the given ``BufferedImage`` type and encode it as ``file_format``."""
        source = self._codecs.read(self._input(content))
        image_class = self._jvm.java.awt.image.BufferedImage
        image = image_class(
            source.getWidth(), source.getHeight(), getattr(image_class, image_type)
        )
        image.getGraphics().drawImage(source, 0, 0, None)
        stream = self._jvm.java.io.ByteArrayOutputStream()
        assert self._codecs.write(image, file_format, stream)
        return bytes(stream.toByteArray())
